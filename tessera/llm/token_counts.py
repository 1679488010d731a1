"""Token counts of whole texts from the counts of their distinct pre-tokens."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import documents, stored
from tessera.operators.udfs import ship_code_by_value

#: The vocabulary writes a blank as this character.
BLANK = "▁"
#: So many of the most frequent pre-tokens are sent to every task; the rest is joined.
FREQUENT = 1 << 19
#: Distinct pre-tokens that a task gathers before it passes them on.
GATHERED = 1 << 20


def pre_tokens(text: str) -> list[str]:
    """Parts of a text that no piece of the vocabulary crosses.

    A piece holds blanks only at its start, so each run of blanks begins a new
    part.  The first blank is left off: the library adds one to what it encodes.
    """
    text = text.replace(BLANK, " ")
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return [part[1:] for part in re.findall(r" +[^ ]*", " " + text)]
    return text.split(" ")


def processor(model: bytes) -> sentencepiece.SentencePieceProcessor:
    found = sentencepiece.SentencePieceProcessor(model_proto=model)
    if any(BLANK in found.id_to_piece(i).lstrip(BLANK) for i in range(found.vocab_size())):
        raise ValueError("pieces of this model span blanks; its texts can't be counted by pre-tokens")
    return found


def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pre-token occurs in the texts of a task."""
    seen: Counter[str] = Counter()

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], names=["part", "n"])

    for batch in batches:
        for text in batch.column("text"):
            seen.update(pre_tokens(text.as_py() or ""))
            if len(seen) > GATHERED:
                yield out()
                seen.clear()
    yield out()


def encode_parts(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = processor(model.value)
        for batch in batches:
            parts = batch.column("part").to_pylist()
            # an empty part is a blank at the end of a text, which is a piece by itself
            tokens = [max(1, len(ids)) for ids in encoder.encode(parts, num_threads=1)] if parts else []
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("n"), pa.array(tokens, pa.int64())], names=["part", "n", "tokens"])

    return run


def sum_frequent(frequent) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add up the frequent pre-tokens of each text and list the others with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = frequent.value
        for batch in batches:
            sums, sizes, ends, parts, counts = [], [], [0], [], []
            for text in batch.column("text"):
                text = text.as_py() or ""
                sizes.append(len(text.encode()))
                own = pre_tokens(text)
                found = list(map(known.get, own))
                sums.append(sum(filter(None, found)))
                if None in found:
                    rest = Counter(part for part, tokens in zip(own, found) if tokens is None)
                    parts.extend(rest.keys())
                    counts.extend(rest.values())
                ends.append(len(parts))
            rare = pa.StructArray.from_arrays([pa.array(parts, pa.string()), pa.array(counts, pa.int32())], names=["part", "n"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(sums, pa.int64()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rare)],
                names=["row", "doc_id", "n_bytes", "tokens", "rare"])

    return run


def token_counts(docs: DataFrame, model_path: str, limit: int = 4096, frequent: int = FREQUENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count each text's tokens without ever listing its ids.

    The distinct pre-tokens of the corpus are counted and encoded once each.
    The ``frequent`` most common ones (a bounded table) go to every task, which
    adds them up where the texts are; all others are shuffled as per-document
    frequencies and joined to their piece counts.

    Null texts count as empty: no bytes, no tokens.  Repeated rows and ids are
    counted row by row, other columns are ignored, an empty table gives no rows.
    """
    ship_code_by_value()
    spark = docs.sparkSession
    with open(model_path, "rb") as file:
        model = spark.sparkContext.broadcast(file.read())
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    parts = texts.select("text").mapInArrow(gather, "part string, n long").groupBy("part").agg(F.sum("n").alias("n"))
    parts = stored(parts.mapInArrow(encode_parts(model), "part string, n long, tokens long"), "piece-counts")

    common = parts.orderBy(F.desc("n"), "part").limit(frequent).select("part", "tokens").toArrow()
    known = spark.sparkContext.broadcast(dict(zip(common.column(0).to_pylist(), common.column(1).to_pylist())))

    id_type = texts.schema["doc_id"].dataType.simpleString()
    sums = stored(
        texts.mapInArrow(sum_frequent(known), f"row long, doc_id {id_type}, n_bytes long, tokens long, rare array<struct<part: string, n: int>>"),
        "frequent-sums")
    rare = sums.select("row", F.inline("rare")).join(parts.select("part", "tokens"), "part")
    rare = rare.groupBy("row").agg(F.sum(F.col("n") * F.col("tokens")).alias("rare_tokens"))
    total = F.col("tokens") + F.coalesce("rare_tokens", F.lit(0))
    return sums.select("row", "doc_id", "n_bytes", "tokens").join(rare, "row", "left").select(
        "doc_id", "n_bytes", total.alias("n_tokens"), (total > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 4096 tokens."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return token_counts(documents(spark, data_dir), os.path.join(folder, "piece_bpe_32k.model"))
