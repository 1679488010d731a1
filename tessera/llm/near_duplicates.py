"""Documents that share most of their word 5-grams, with Bayesian pruning of candidates."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text_arrays as ta
from tessera.llm.components import connected_components
from tessera.llm.tables import documents, stored
from tessera.operators.udfs import ship_code_by_value

WIDTH = 5
#: MinHash values, in bands that bring candidates together: a pair at a
#: similarity of 0.8 misses all bands with a probability of 0.00005.
BANDS, BAND = 25, 5
#: Values compared between two looks at the posterior.
STEP = 25
#: Texts of a large group are compared in blocks of about this size.
BLOCK = 128


def shingle_sets(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The distinct word 5-grams of each text, as sorted hashes.

    A text of one to four words has one gram of all its words.
    """
    starts, ends, owner = ta.runs(ta.not_space(data), offsets)
    words = ta.RollingHash(data)(starts, ends)
    grams = ta.window_hashes(words, WIDTH)
    bounds = np.searchsorted(owner, np.arange(len(offsets)))
    return [
        np.unique(grams[a:b - WIDTH + 1]) if b - a >= WIDTH else ta.window_hashes(words[a:b], b - a) if b > a else grams[:0]
        for a, b in zip(bounds[:-1], bounds[1:])
    ]


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values of each set, one row each; empty sets get the largest value."""
    factors = ta.mix(np.arange(1, BANDS * BAND + 1, dtype=np.uint64)) | np.uint64(1)
    out = np.full((len(sets), len(factors)), 0xFFFFFFFF, np.uint32)
    filled = [i for i, s in enumerate(sets) if len(s)]
    if filled:
        grams = np.concatenate([sets[i] for i in filled])
        starts = np.cumsum([0] + [len(sets[i]) for i in filled[:-1]])
        for k, factor in enumerate(factors):
            out[filled, k] = np.minimum.reduceat(grams * factor >> np.uint64(32), starts)
    return out


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A digest of each text's set of 5-grams, and a key for each band of MinHash values."""
    for batch in batches:
        for first, last, data, offsets in ta.slices(batch.column("text"), 1 << 20):
            sets = shingle_sets(data, offsets)
            values = signatures(sets).reshape(-1, BAND).astype(np.uint64)
            keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), len(sets))
            for k in range(BAND):
                keys = ta.mix(keys * np.uint64(ta.STEP) + values[:, k])
            rows = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), rows.column("text_key"), pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(0, len(keys) + 1, BANDS), pa.int32()), pa.array(keys.view(np.int64)))],
                names=["doc_id", "text_key", "digest", "bands"])


def gram_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in ta.slices(batch.column("text"), 1 << 20):
            sets = shingle_sets(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("node").slice(first, last - first), pa.array([s.tobytes() for s in sets], pa.binary()), pa.array([s.tobytes() for s in signatures(sets)], pa.binary())],
                names=["node", "grams", "signature"])


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """After n compared values, how many must match for a pair to stay.

    With every similarity equally likely at first, m matches among n values
    leave a beta distribution; a pair goes when the probability of reaching
    ``threshold`` is below ``tolerance``.
    """
    def reaches(m: int, n: int) -> float:
        return sum(comb(n + 1, j) * threshold**j * (1 - threshold) ** (n + 1 - j) for j in range(m + 1))

    return {n: next((m for m in range(n + 1) if reaches(m, n) >= tolerance), n) for n in range(STEP, BANDS * BAND + 1, STEP)}


def similar_pairs(grams: list[np.ndarray], values: np.ndarray, pairs: np.ndarray, threshold: float, needed: dict[int, int]) -> np.ndarray:
    """Of the given pairs of rows, those whose sets have at least the threshold in common.

    MinHash values are compared step by step, and after each step the pairs
    that will hardly reach the threshold drop out.  The others are settled by
    the sizes of their true intersections.
    """
    matches = np.zeros(len(pairs), np.int64)
    for n, least in needed.items():
        matches += (values[pairs[:, 0], n - STEP:n] == values[pairs[:, 1], n - STEP:n]).sum(1)
        stay = matches >= least
        pairs, matches = pairs[stay], matches[stay]
    if not len(pairs):
        return pairs
    rows, places = np.unique(pairs, return_inverse=True)
    places = places.reshape(pairs.shape)
    sizes = np.array([len(grams[r]) for r in rows])
    _, column, times = np.unique(np.concatenate([grams[r] for r in rows]), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1  # a gram of one text is in no intersection
    owner = np.repeat(np.arange(len(rows)), sizes)[times[column] > 1]
    column = shared[column[times[column] > 1]]
    common = np.zeros((len(rows), len(rows)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, [first, first + 8192])
        table = np.zeros((len(rows), 8192), np.float32)
        table[owner[a:b], column[a:b] - first] = 1
        common += table @ table.T
    both = common[places[:, 0], places[:, 1]]
    return pairs[both >= threshold * (sizes[places].sum(1) - both) - 1e-6]


def first_shared_band(values: np.ndarray, left: np.ndarray, right: np.ndarray, band: int) -> np.ndarray:
    """Of the given pairs of rows, those that agree on this band and on none before it."""
    bands = values.reshape(len(values), BANDS, BAND)
    fits = (bands[left, band] == bands[right, band]).all(1)
    left, right = left[fits], right[fits]
    fits[fits] = ~(bands[left, :band] == bands[right, :band]).all(2).any(1)
    return fits


def compare_blocks(threshold: float, tolerance: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Compare the texts of each pair of blocks, which arrive one after another.

    Where the blocks are of one band, a pair has its turn in the first band
    that it shares, so it counts once.  Returns for each text its number of
    links, and the smallest text that it is linked to, directly or through
    others of the two blocks.
    """
    needed = least_matches(threshold, tolerance)

    def compare(rows: list[dict]) -> pa.RecordBatch:
        ids = np.array([r["node"] for r in rows], np.int64)
        order = np.argsort(ids)
        ids, rows = ids[order], [rows[i] for i in order]
        values = np.frombuffer(b"".join(r["signature"] for r in rows), np.uint32).reshape(len(rows), -1)
        block = np.array([r["block"] for r in rows])
        left, right = np.triu_indices(len(rows), 1)
        if rows[0]["low"] != rows[0]["high"]:
            across = block[left] != block[right]  # pairs inside a block have a turn of their own
            left, right = left[across], right[across]
        if rows[0]["pos"] >= 0:
            first = first_shared_band(values, left, right, rows[0]["pos"])
            left, right = left[first], right[first]
        pairs = similar_pairs([np.frombuffer(r["grams"], np.uint64) for r in rows], values, np.stack([left, right], 1), threshold, needed)
        links = np.bincount(pairs.ravel(), minlength=len(rows))
        root = np.arange(len(rows))
        while True:
            new = root.copy()
            np.minimum.at(new, pairs[:, 0], root[pairs[:, 1]])
            np.minimum.at(new, pairs[:, 1], root[pairs[:, 0]])
            new = new[new]
            if (new == root).all():
                break
            root = new
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(links, pa.int64()), pa.array(ids[root])], names=["node", "links", "root"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, rows = None, []
        for batch in batches:
            for row in batch.to_pylist():
                now = row["unit"], row["low"], row["high"]
                if now != key and rows:
                    yield compare(rows)
                    rows = []
                key = now
                rows.append(row)
        if rows:
            yield compare(rows)

    return run


def comparison_units(keys: DataFrame, met: DataFrame, candidates: DataFrame) -> DataFrame:
    """The sets of texts to compare pair by pair: ``node, unit, pos, blocks``.

    A connected group of candidates is one set (``pos`` is -1) if it fits a
    block, or if most of its texts share bands anyway.  Otherwise, as in a
    long chain, each of its bands is a set.  The form that sends fewer texts
    to blocks is taken, so the work grows with the texts and with the pairs
    that share a band, not with the square of a group.
    """
    def blocks(texts: str) -> Column:
        return F.ceil(F.col(texts) / BLOCK).cast("int")

    size = candidates.groupBy("root").agg(F.count("*").alias("texts"))
    by_band = met.join(candidates.withColumnRenamed("node", "b"), "b")
    split = by_band.groupBy("root").agg(F.sum(F.col("n") * blocks("n")).alias("split"))
    apart = (F.col("texts") > BLOCK) & (F.col("split") < F.col("texts") * blocks("texts"))
    groups = stored(size.join(split, "root").select("root", "texts", apart.alias("apart")), "candidate-groups")

    whole = candidates.join(groups.where("NOT apart"), "root").select("node", F.col("root").alias("unit"), F.lit(-1).alias("pos"), blocks("texts").alias("blocks"))
    bands = by_band.join(groups.where("apart"), "root").select("band", blocks("n").alias("blocks"))
    return whole.unionByName(keys.join(bands, "band").select("node", F.col("band").alias("unit"), "pos", "blocks"))


def linked_texts(docs: DataFrame, threshold: float, tolerance: float, id_col: str, text_col: str) -> DataFrame:
    """For each row its id, the hash of its text, its class and group (as nodes), and the links of its class.

    A node stands for one set of 5-grams and is named by the set's digest, so
    rows are compared whether or not they have an id of their own.
    """
    ship_code_by_value()
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    sketches = texts.mapInArrow(sketch, "doc_id long, text_key long, digest binary, bands array<long>")
    sketches = stored(sketches.select("doc_id", "text_key", F.xxhash64("digest").alias("node"), "bands"), "text-sketches")
    place = F.coalesce("doc_id", "text_key").alias("place")  # with the text's hash, finds one row of each class again
    classes = sketches.groupBy("node").agg(F.min(F.struct(place, "text_key")).alias("first"), F.first("bands").alias("bands"))
    classes = stored(classes.select("node", "first.place", "first.text_key", "bands"), "text-classes")

    keys = classes.select("node", F.posexplode("bands").alias("pos", "band"))
    met = keys.groupBy("band").agg(F.min("node").alias("b"), F.count("*").alias("n"), F.bit_xor("node").alias("texts"), F.first("pos").alias("pos")).where("n > 1")
    # bands that bring the same texts together: the first stands for all
    met = stored(met.groupBy("b", "n", "texts").agg(F.min(F.struct("pos", "band")).alias("first")).select("b", "n", "first.band"), "shared-bands")
    candidates = stored(connected_components(keys.join(met, "band").select(F.col("node").alias("a"), "b")), "candidates")

    members = candidates.join(classes.select("node", "place", "text_key"), "node").select("node", "place", "text_key")
    grams = texts.select(place, "text_key", "text").join(members, ["place", "text_key"]).dropDuplicates(["node"])
    grams = stored(grams.select("node", "text").mapInArrow(gram_rows, "node long, grams binary, signature binary"), "text-grams")

    units = comparison_units(keys, met, candidates)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = units.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).select("node", "unit", "pos", "block", other).select(
        "node", "unit", "pos", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    turns = grams.join(placed, "node").repartition("unit", "low", "high").sortWithinPartitions("unit", "low", "high")
    found = stored(turns.mapInArrow(compare_blocks(threshold, tolerance), "node long, links long, root long"), "links")

    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("node").agg(F.sum("links").alias("n_links")).where("n_links > 0")
    linked = links.join(groups, "node")
    return sketches.select("doc_id", "text_key", "node").join(linked, "node", "left").select(
        "doc_id", "text_key", "node", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "node").alias("root"))


def near_duplicates(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Join documents whose sets of word 5-grams have a Jaccard similarity of ``threshold`` or more.

    Documents with the same set form a class, named by its smallest id, and
    only one of each class is compared.  Classes that share a band of MinHash
    values are candidates; connected candidates are compared in pairs of
    blocks, so that no task holds a large group.  Pairs are dropped as soon as
    the posterior probability of reaching the threshold falls below
    ``tolerance``, and the rest is verified exactly.

    Returns one row per document: ``doc_id``, ``class_id``, ``n_links`` (other
    classes that its class is linked to) and ``group_id``, the smallest id
    among all documents connected by links.  Null and blank texts form one
    class.  Documents without an id are compared like all others, but can't be
    referred to: their own rows have null class and group.  Different texts
    under one id are compared each for itself.  Ids are
    whole numbers; other columns are ignored; an empty table gives no rows.
    """
    rows = stored(linked_texts(docs, threshold, tolerance, id_col, text_col), "linked-texts")
    classes = rows.groupBy("node", "root").agg(F.min("doc_id").alias("class_id"))
    groups = classes.groupBy("root").agg(F.min("class_id").alias("group_id"))
    named = classes.join(groups, "root").select("node", "class_id", "group_id")
    known = F.col("doc_id").isNotNull()
    return rows.join(named, "node").select(
        "doc_id", F.when(known, F.col("class_id")).alias("class_id"),
        F.when(known, F.col("n_links")).otherwise(0).alias("n_links"), F.when(known, F.col("group_id")).alias("group_id"))


def first_of_groups(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-4) -> DataFrame:
    """Id and text hash (``text_key``) of one row of each group of near copies.

    It is the one with the smallest id; rows without an id come last.
    """
    rows = linked_texts(docs, threshold, tolerance, "doc_id", "text")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")).alias("first")
    return rows.groupBy("root").agg(first).select("first.doc_id", "first.text_key")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class, links and group of near copies for every document."""
    return near_duplicates(documents(spark, data_dir))
