"""Exact duplicates, found by a stream that remembers every text it has seen."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import documents, stored
from tessera.session import new_run_dir, settings
from tessera.streaming.sinks import run_foreach_batch


def normalised(text: Column) -> Column:
    """Every run of white space becomes one blank; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def sha256(text: Column) -> Column:
    """Never null, so that a join on it needn't compute it once more to look for nulls."""
    return F.coalesce(F.sha2(text, 256), F.lit(""))


def key_filter(keys: int) -> dict[str, str]:
    """Settings with which Spark drops rows ahead of a join by a Bloom filter of the other side's keys.

    Without them it does so in far larger tables only.  The filter takes two
    bytes a key, and 8 MB at most.
    """
    keys = min(max(keys, 1000), 4_000_000)
    values = {"enabled": "true", "applicationSideScanSizeThreshold": 0, "creationSideThreshold": 2**63 - 1, "expectedNumItems": keys, "numBits": 16 * keys}
    return {f"spark.sql.optimizer.runtime.bloomFilter.{name}": str(value) for name, value in values.items()}


def shared_digests(texts: DataFrame, hits: DataFrame) -> DataFrame:
    """Digests that different texts share, of those in ``hits``.

    The join comes last, so that many copies of one text shrink to one in each task.
    """
    contents = texts.groupBy("digest").agg(F.min("content").alias("low"), F.max("content").alias("high"))
    return contents.join(hits, "digest").where("low != high").select("digest")


def remember(arrivals: DataFrame, run: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the digests through keyed state that never expires; return the state.

    The state lies in RocksDB on the executors' disks, with its changes in the
    checkpoint.  Per digest it holds the first document (smallest id, then
    first row) with the file that has its text, and the number of rows seen.
    Each micro-batch writes the keys that it changed to its own folder, so a
    batch that is repeated after a failure replaces its output.
    """
    spark = arrivals.sparkSession
    arrivals.write.parquet(f"{run}/arrivals")
    reader = spark.readStream.schema(arrivals.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    state = reader.parquet(f"{run}/arrivals").groupBy("digest").agg(
        F.min(F.struct("doc_id", "row", "file")).alias("first"), F.count("*").alias("seen"),
    )
    # a table of no rows, so that the folder has a schema when nothing arrives
    empty = arrivals.limit(0).groupBy("digest").agg(F.min(F.struct("doc_id", "row", "file")).alias("first"), F.count("*").alias("seen"))
    empty.write.parquet(f"{run}/state/batch=-1")

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{run}/state/batch={batch_id}")

    run_foreach_batch(state, save, f"{run}/checkpoint")
    changes = spark.read.parquet(f"{run}/state")
    latest = changes.groupBy("digest").agg(F.max_by(F.struct("first", "seen"), "batch").alias("last"))
    return latest.select("digest", "last.first", "last.seen")


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    digest: Callable[[Column], Column] = sha256, files_per_batch: int | None = None,
    locator: Callable[[], Column] = F.input_file_name,
) -> DataFrame:
    """Name for every document the one that stays of all with the same text.

    Texts are equal when they are identical after each run of white space is
    replaced by one blank; null counts as empty.  Of equal texts, the row with
    the smallest id stays; a null id is smaller than any other, and of rows
    that repeat an id as well, one stays.

    Only digests pass through the stream.  A document is a hit when its digest
    was seen more than once; the full texts of all hits are then compared, and
    texts that merely share a digest are grouped by their content.  Other
    columns are ignored, and an empty table gives no rows.

    ``locator`` says where a row's text lies.  By default that is its file,
    which Spark knows for documents read from one table; for a join or union
    of several, name a column of theirs instead.
    """
    spark = docs.sparkSession
    run = new_run_dir(spark, "exact-duplicates")
    text = normalised(F.col(text_col))
    texts = docs.select(digest(text).alias("digest"), text.alias("content"))
    arrivals = docs.select(
        F.col(id_col).alias("doc_id"), F.monotonically_increasing_id().alias("row"), locator().alias("file"),
        digest(text).alias("digest"), sha256(text).alias("text_sha256"),
    )
    known = stored(remember(arrivals, run, files_per_batch), "known-digests")
    arrivals = spark.read.parquet(f"{run}/arrivals")

    hits = known.where("seen > 1").select("digest")
    with settings(spark, key_filter(hits.count())):
        mixed = stored(shared_digests(texts, hits), "shared-digests")
    groups = known.select("digest", "first", "seen")
    if mixed.isEmpty():
        named = arrivals.join(groups, "digest")
    else:
        # a digest that several texts share: their SHA-256 tells them apart
        apart = arrivals.join(mixed, "digest", "left_semi").groupBy("digest", "text_sha256").agg(
            F.min(F.struct("doc_id", "row", "file")).alias("first"), F.count("*").alias("seen"))
        named = arrivals.join(mixed, "digest", "left_anti").join(groups, "digest").unionByName(
            arrivals.join(apart, ["digest", "text_sha256"]))
    return named.select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), F.col("seen").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256",
    )


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id of the copy that stays and the size of its group."""
    return exact_duplicates(documents(spark, data_dir))
