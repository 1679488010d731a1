"""Passages that occur more than once in the corpus, cut out byte for byte."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text_arrays as ta
from tessera.llm.tables import discard, documents, stored
from tessera.operators.udfs import ship_code_by_value

#: Bytes whose rolling hash may be a trigger, as a power of two.
TRIGGER_WIDTH = 16
#: Neighbouring strings that are first judged together.
BLOCK = 16
#: Occurrences from which the rows of a key are matched where they lie.
COMMON = 10_000


def phrases(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Split the start positions of all ``length``-byte strings into phrases.

    The trigger of a string is the smallest rolling hash near its start, so it
    depends on the string alone and equal strings have equal triggers.  A
    phrase is a run of starts with one trigger.  Returns first start, number of
    starts, distance from the first start to the trigger, a hash of the bytes
    that all its strings share, and a hash of all its bytes.
    """
    reach = 1 << (max(1, length * 2 // 3)).bit_length() - 1
    width = min(TRIGGER_WIDTH, length - reach + 1)
    sizes = np.diff(offsets)
    long = sizes >= length
    if not long.any():
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    digest = ta.RollingHash(data)
    at = np.arange(len(data) - width + 1)
    least = digest(at, at + width) & np.uint64(0xFFFFFFFF00000000) | at.astype(np.uint64)
    step = 1
    while step < reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    valid = np.zeros(len(data) + 1, np.int8)
    valid[offsets[:-1][long]] += 1
    valid[offsets[1:][long] - length + 1] -= 1
    starts = np.flatnonzero(np.cumsum(valid)[:-1])
    trigger = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], trigger[1:] != trigger[:-1]]))
    count = np.diff(np.append(first, len(starts)))
    low, trigger = starts[first], trigger[first]
    core = digest(trigger, trigger + length - reach + 1)
    full = digest(low, low + count - 1 + length) ^ ta.mix((trigger - low).astype(np.uint64) + np.uint64(1))
    return low, count, trigger - low, core, full


def parse(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The phrases of each text: the parse of the corpus."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in ta.slices(batch.column("text")):
                low, count, lead, core, full = phrases(data, offsets, length)
                owner = np.searchsorted(offsets, low, "right") - 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("text_key").take(pa.array(first + owner)), pa.array(low - offsets[owner], pa.int64()), pa.array(count, pa.int32()), pa.array(lead, pa.int32()), pa.array(core.view(np.int64)), pa.array(full.view(np.int64))],
                    names=["text_key", "low", "count", "lead", "core", "full"])

    return run


def strings_of_phrases(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A hash for each string of the chosen phrases, in blocks of neighbours.

    Blocks are counted from the trigger, so that equal strings lie in equal
    blocks.  ``shared`` is a hash of the bytes that all strings of a block have.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, chosen in zip(batch.column("text"), batch.column("chosen")):
                digest = ta.RollingHash(np.frombuffer(text.as_py().encode(), np.uint8))
                low, count, lead, core, full, copies = (np.asarray(c) for c in chosen.values.flatten())
                place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                phrase = np.repeat(np.arange(len(low)), count)
                block = (lead[phrase] - place) // BLOCK
                first = np.flatnonzero(np.concatenate([[True], (block[1:] != block[:-1]) | (phrase[1:] != phrase[:-1])]))
                at = low[phrase] + place
                own, block = phrase[first], block[first]
                start = (low + lead)[own] - block * BLOCK
                shared = digest(start, start + length - BLOCK + 1) ^ ta.mix(block.astype(np.uint64) + np.uint64(1))
                strings = pa.ListArray.from_arrays(pa.array(np.append(first, len(at)), pa.int32()), pa.array(digest(at, at + length).view(np.int64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core[own]), pa.array(full[own]), pa.array(place[first], pa.int32()), pa.array(copies[own]), pa.array(shared.view(np.int64)), strings],
                    names=["core", "full", "place", "copies", "shared", "strings"])

    return run


def cut_out(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Remove every byte of the repeated strings from each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("found")):
                data = text.as_py().encode()
                removed = spans = 0
                if found.is_valid and len(found.values):
                    change = np.zeros(len(data) + 1, np.int64)
                    low, count, places = found.values.flatten()
                    low, count = np.asarray(low), np.asarray(count)
                    whole = np.asarray(places.is_null())
                    np.add.at(change, low[whole], 1)
                    np.add.at(change, low[whole] + count[whole] - 1 + length, -1)
                    sizes = np.asarray(places.value_lengths().fill_null(0))
                    starts = np.repeat(low, sizes) + np.asarray(places.flatten(), np.int64)
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + length, -1)
                    gone = np.cumsum(change)[:-1] > 0
                    removed = int(gone.sum())
                    spans = int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                else:
                    kept = data
                rows.append((len(data), removed, spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.string()), pa.array(columns[4], pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])

    return run


def lookup(rows: DataFrame, found: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join ``rows`` with ``found``, which has every key once, with ``seen`` telling how often it occurs.

    Very common keys are few, so every task gets them and their rows stay where
    they lie.  Gathered by key, they could be too many for one task.
    """
    common = found.where(F.col("seen") >= COMMON)
    rest = rows.join(F.broadcast(common.select(keys)), keys, "left_anti").join(found.where(F.col("seen") < COMMON), keys, how)
    return rows.join(F.broadcast(common), keys).unionByName(rest).drop("seen")


def repeated(rows: DataFrame, keys: list[str], copies: str = "1") -> DataFrame:
    """The rows whose key occurs more than once, where a row stands for ``copies`` occurrences."""
    return lookup(rows, rows.groupBy(keys).agg(F.sum(F.expr(copies)).alias("seen")).where("seen > 1"), keys)


def without_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte covered by a ``length``-byte string that also starts elsewhere.

    Rolling-hash triggers cut the corpus into phrases.  The distinct phrases
    are the dictionary, and the phrases of each text in their order the parse.
    A phrase whose core occurs once holds no repeated string; a phrase that
    occurs as a whole more than once holds nothing else.  Only phrases at the
    edge of a repeat, which share their core but not all bytes, are taken apart
    into blocks of strings, and those into strings.  Each step counts hashes, combined in every task first, and
    looks up very common ones where they lie, so the phrases that many documents share are never gathered in one place.

    Texts count as UTF-8 bytes, null as empty; matches never cross texts, and
    all strings are judged on the input.  Repeated rows are copies of each
    other.  Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept``
    with the remaining bytes; other columns are ignored; an empty table gives
    no rows.
    """
    ship_code_by_value()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("doc_id"), _key(text).alias("text_key"), text.alias("text"))
    corpus = stored(
        texts.select("text_key", "text").where(F.octet_length("text") >= length).mapInArrow(parse(length), "text_key binary, low long, count int, lead int, core long, full long"),
        "phrases")
    repeats = stored(repeated(corpus, ["core"]), "repeated-phrases")
    discard(corpus)
    dictionary = stored(
        repeats.groupBy("core", "full").agg(F.count("*").alias("copies"), F.min(F.struct("text_key", "low", "count", "lead")).alias("sample")), "dictionary")

    chosen = repeated(dictionary, ["core"]).groupBy("sample.text_key").agg(
        F.collect_list(F.struct("sample.low", "sample.count", "sample.lead", "core", "full", "copies")).alias("chosen"))
    strings = texts.join(chosen, "text_key").dropDuplicates(["text_key"]).select("text", "chosen")
    blocks = stored(strings.mapInArrow(strings_of_phrases(length), "core long, full long, place int, copies long, shared long, strings array<long>"), "edge-strings")
    edge_strings, blocks = blocks, stored(repeated(blocks, ["core", "shared"], "copies"), "open-strings")
    discard(edge_strings)
    strings = blocks.select("core", "full", "place", "copies", F.posexplode("strings").alias("next", "string"))
    again = repeated(strings, ["core", "string"], "copies").where("copies = 1")
    partly = again.groupBy("core", "full").agg(F.collect_list(F.col("place") + F.col("next")).alias("places")).withColumn("seen", F.lit(1).cast("long"))
    whole = dictionary.where("copies > 1").select("core", "full", F.lit(None).cast("array<int>").alias("places"), F.col("copies").alias("seen"))

    found = lookup(repeats, whole.unionByName(partly), ["core", "full"]).groupBy("text_key", "low", "count", "places").agg(F.count("*").alias("seen"))
    found = stored(found.groupBy("text_key").agg(F.collect_list(F.struct("low", "count", "places")).alias("found"), F.max("seen").alias("seen")), "repeats-by-text")
    for table in (repeats, dictionary, blocks):
        discard(table)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return lookup(texts, found, ["text_key"], "left").select("doc_id", "text", "found").mapInArrow(
        cut_out(length), f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")


def _key(text: Column) -> Column:
    return F.unhex(F.md5(text.cast("binary")))


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur elsewhere."""
    return without_repeats(documents(spark, data_dir)).drop("kept")
