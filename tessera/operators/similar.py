"""Most similar documents by the cosine of their sparse vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.topn import top_n_per_group
from tessera.operators.udfs import ship_code_by_value

#: Orders in which neighbours are compared, and bits of each order's key.
ORDERS, BITS = 16, 48
#: Neighbours that are compared with each other and with the next as many.
BLOCK = 256


def unit_vectors(entries: pa.ListArray, size: int) -> np.ndarray:
    """Dense rows of length one from lists of ``(bucket, weight)``."""
    out = np.zeros((len(entries), size))
    row = np.repeat(np.arange(len(entries)), np.asarray(entries.value_lengths()))
    bucket, weight = entries.flatten().flatten()
    out[row, np.asarray(bucket)] = np.asarray(weight)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def order_keys(size: int, orders: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each order, on which sides of some random planes a vector lies."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = np.random.default_rng(17).normal(size=(size, orders * BITS)).astype(np.float32)
        for batch in batches:
            for first in range(0, len(batch), 1024):
                part = batch.slice(first, 1024)
                sides = (unit_vectors(part.column("entries"), size).astype(np.float32) @ planes > 0).reshape(len(part), orders, BITS)
                keys = sides @ (1 << np.arange(BITS, dtype=np.int64)[::-1])
                ends = pa.array(np.arange(0, keys.size + 1, orders), pa.int32())
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(ends, pa.array(keys.ravel()))], names=[*part.schema.names, "keys"])

    return run


def compare_neighbours(size: int, top: int, block: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each row's best ``top`` among its block, the block before and the one after."""

    def best(scores: np.ndarray, rows: pa.Array, others: pa.Array) -> pa.RecordBatch:
        places = np.argpartition(-scores, min(top, scores.shape[1]) - 1, 1)[:, :top]
        found = np.take_along_axis(scores, places, 1)
        row, at = np.nonzero(found > 0)
        return pa.RecordBatch.from_arrays([rows.take(pa.array(row)), others.take(pa.array(places[row, at])), pa.array(found[row, at])], names=["id", "other", "similarity"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, pa.Array]]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            order = np.asarray(batch.column("order"))
            bounds = np.flatnonzero(np.diff(order, prepend=-1)).tolist()
            for first, last in zip(bounds, [*bounds[1:], len(batch)]):
                while first < last:
                    if held and held[0].column("order")[0].as_py() != order[first]:
                        yield joined(held)
                        held = []
                    end = min(last, first + block - sum(map(len, held)))
                    held.append(batch.slice(first, end - first))
                    first = end
                    if sum(map(len, held)) == block:
                        yield joined(held)
                        held = []
        if held:
            yield joined(held)

    def joined(held: list[pa.RecordBatch]) -> tuple[int, pa.Array, pa.Array]:
        table = pa.Table.from_batches(held).combine_chunks()
        return table["order"][0].as_py(), table["id"].combine_chunks(), table["entries"].combine_chunks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for order, ids, entries in blocks(batches):
            vectors = unit_vectors(entries, size)
            scores = vectors @ vectors.T
            np.fill_diagonal(scores, 0)
            yield best(scores, ids, ids)
            if last and last[0] == order:
                scores = vectors @ last[2].T
                yield best(scores, ids, last[1])
                yield best(scores.T, last[1], ids)
            last = order, ids, vectors

    return run


def most_similar(vectors: DataFrame, size: int, top: int = 5, orders: int = ORDERS, block: int = BLOCK) -> DataFrame:
    """About the ``top`` rows with the highest cosine to each row: ``(id, other, similarity)``.

    ``vectors`` has ``id`` and ``entries``, a list of ``(bucket, weight)``.  In
    each of several orders, rows are sorted by the sides of random planes that
    they lie on, so that rows at a small angle tend to be neighbours; each is
    compared exactly with those in and beside its block.  The work grows in
    proportion to the rows, and equal or very common vectors spread over many
    blocks like all others.  Similarities are exact, the choice of rows isn't:
    more ``orders`` or a larger ``block`` find more.  Rows whose weights are
    all zero take no part.
    """
    ship_code_by_value()
    id_type = vectors.schema["id"].dataType.simpleString()
    entry = vectors.schema["entries"].dataType.simpleString()
    filled = vectors.select("id", "entries").where(F.exists("entries", lambda e: e["weight"] != 0))
    keyed = filled.mapInArrow(order_keys(size, orders), f"id {id_type}, entries {entry}, keys array<long>")
    placed = keyed.select("id", "entries", F.posexplode("keys").alias("order", "key")).withColumn("deal", F.xxhash64("id"))
    dealt = placed.repartitionByRange("order", "key", "deal").sortWithinPartitions("order", "key", "deal")
    found = dealt.select("order", "id", "entries").mapInArrow(compare_neighbours(size, top, block), f"id {id_type}, other {id_type}, similarity double")
    once = found.groupBy("id", "other").agg(F.max("similarity").alias("similarity"))
    return top_n_per_group(once, ["id"], [F.desc("similarity"), F.asc("other")], top)
