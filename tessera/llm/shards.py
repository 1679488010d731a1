"""Contiguous, balanced shards from a global running sum of document sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import documents, stored


def balanced_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut the documents, in the order of their ids, into shards of nearly equal bytes.

    The rows are ranged over tasks and sorted there.  The totals of these
    ranges, one row each, give every range the bytes and rows before it, and a
    running sum inside the range gives every document its place in the whole
    corpus.  A document belongs to the shard in which its first byte falls
    when all bytes are cut into equal parts, so a shard misses its target by
    less than one document at either end.

    A document's size is its UTF-8 length plus 1; null texts have no bytes.
    Null ids come first; rows with equal ids lie side by side in any shard.
    Other columns are ignored.  An empty table gives no rows.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("row"),
    )
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(rows.repartitionByRange(parts, "doc_id", "row").withColumn("part", F.spark_partition_id()), "shard-sizes")

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("part").agg(F.sum("size").alias("part_bytes"), F.count("*").alias("part_rows"))
    totals = totals.select(
        "part",
        F.coalesce(F.sum("part_bytes").over(before), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("part_rows").over(before), F.lit(0)).alias("rows_before"),
        F.sum("part_bytes").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("all_bytes"),
    )
    inside = Window.partitionBy("part").orderBy("doc_id", "row")
    start = F.col("bytes_before") + F.sum("size").over(inside) - F.col("size")
    placed = rows.join(F.broadcast(totals), "part").select(
        "doc_id", "size", "text_crc32",
        # whole numbers only: the shard is floor(start * shards / all_bytes)
        F.floor(start.cast("decimal(38,0)") * shards / F.col("all_bytes")).cast("int").alias("shard"),
        (F.col("rows_before") + F.row_number().over(inside) - 1).alias("place"),
    )
    placed = stored(placed, "shard-places")
    firsts = placed.groupBy("shard").agg(F.min("place").alias("first_place"))
    return placed.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        (F.col("place") - F.col("first_place")).alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes over all documents, gapless slots in each."""
    return balanced_shards(documents(spark, data_dir))
