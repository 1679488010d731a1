"""Hard negatives for contrastive training: rows of another label that lie nearly as close as the positives."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored
from tessera.operators.udfs import ship_code_by_value

#: Vector components are compared as whole numbers of this fraction.
SCALE = 256
#: Components of the rows that one task holds, and rows of a length bucket.
HELD, BUCKET = 1 << 23, 4096
#: Coordinates of an anchor, its largest, whose feasible ranges are looked up.
FOCUS = 4
#: Anchors compared at a time.
TURN = 256


def table(lists: pa.Array, width: int | None = None, filler: float = 0.0) -> np.ndarray:
    """Lists of numbers as rows of one width; shorter ones are filled up, longer ones cut."""
    sizes = np.asarray(lists.value_lengths(), np.int64)
    width = int(sizes.max(initial=0)) if width is None else width
    values = np.asarray(lists.flatten(), np.float64)
    row = np.repeat(np.arange(len(sizes)), sizes)
    at = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    out = np.full((len(sizes), width), filler)
    out[row[at < width], at[at < width]] = values[at < width]
    return out


class Bucket:
    """Rows of about one length, with a sorted list of their values in each coordinate."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lengths: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.longest = lengths.max()
        self.unit = (vectors / np.maximum(lengths, 1e-9)[:, None]).astype(np.float32)
        self.order = np.argsort(self.unit, 0).T
        # the lists lie end to end, each 4 above the last, so that one search serves all
        shift = 4.0 * np.arange(vectors.shape[1])[:, None]
        self.values = (np.take_along_axis(self.unit.T, self.order, 1) + shift).ravel()

    def candidates(self, unit: np.ndarray, cosine: np.ndarray) -> np.ndarray:
        """Which rows may have at least this cosine with each anchor.

        The angle between a row and an axis differs from the anchor's by no
        more than the angle between the two.  That gives a range of values for
        each focus coordinate; the rows in all ranges are the candidates.
        """
        n = len(self.ids)
        found = np.repeat((cosine <= 1)[:, None], n, 1)
        focus = np.argsort(-abs(unit), 1)[:, :FOCUS]
        if not focus.size:
            return found
        axis = np.arccos(np.take_along_axis(unit, focus, 1).clip(-1, 1))
        angle = np.arccos(cosine.clip(-1, 1))[:, None]
        low, high = np.cos(np.minimum(np.pi, axis + angle)) - 1e-5, np.cos(np.maximum(0, axis - angle)) + 1e-5
        first = np.searchsorted(self.values, low + 4 * focus) - n * focus
        last = np.searchsorted(self.values, high + 4 * focus, "right") - n * focus
        for anchor in np.flatnonzero(((last - first).min(1) < n) & (cosine <= 1)):
            short = (last - first)[anchor].argmin()
            own = self.order[focus[anchor, short], first[anchor, short]:last[anchor, short]]
            values = self.unit[own[:, None], focus[anchor]]
            own = own[((values >= low[anchor]) & (values <= high[anchor])).all(1)]
            found[anchor] = False
            found[anchor, own] = True
        return found


def buckets(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> list[Bucket]:
    """The rows by length, longest first."""
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    parts = [order[k:k + BUCKET] for k in range(0, len(order), BUCKET)]
    return [Bucket(ids[p], labels[p], vectors[p], lengths[p]) for p in parts]


def leading(found: list[np.ndarray], top: int) -> list[np.ndarray]:
    """The ``top`` best of each anchor and range: higher scores first, then smaller ids."""
    anchor, part, ids, scores = found
    order = np.lexsort((ids, -scores, part, anchor))
    group = anchor[order] << 32 | part[order]
    first = np.flatnonzero(np.diff(group, prepend=-1))
    place = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
    return [c[order[place < top]] for c in found]


def reached(scores: np.ndarray, top: int) -> np.ndarray:
    """For each line a score that at least ``top`` of its entries reach.

    It is the worst of the ``top`` best maxima of short runs: little below the
    exact one, and found without sorting whole lines.
    """
    size = scores.shape[1]
    maxima = np.maximum.reduceat(scores, np.arange(0, size, min(64, size // top)), 1)
    return np.partition(maxima, -top, 1)[:, -top]


def best_in_ranges(index: list[Bucket], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray, top: int, same: bool) -> list[np.ndarray]:
    """For each anchor and range of scores the ``top`` best rows in it: anchor, range, row id and score.

    ``low`` and ``high`` have a row for each anchor and a column for each range
    (a lower bound of infinity leaves it out).  As rows are found, the lower
    bounds rise to the worst of the best, and later buckets are pruned harder.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    unit = vectors / np.maximum(lengths, 1e-9)[:, None]
    least = low.copy()
    lowest, highest = np.where(low <= high, high, np.inf).min(1, initial=np.inf), high.max(1, initial=-np.inf)
    found = [np.zeros(0, np.int64)] * 4
    for bucket in index:
        need = least.min(1, initial=np.inf)
        reach = lengths * bucket.longest
        alive = bucket.candidates(unit, np.where(need > 0, need / np.maximum(reach, 1e-9) - 1e-6, -1))
        alive &= ((bucket.labels == labels[:, None]) == same) & (bucket.ids != ids[:, None])
        if alive.mean() < 0.02:
            anchor, row = np.nonzero(alive)
            scores = np.full(alive.shape, -np.inf)
            scores[anchor, row] = np.einsum("ij,ij->i", vectors[anchor], bucket.vectors[row])
        else:  # most rows are candidates: one product verifies them all
            kind = np.float32 if reach.max() < 1 << 24 else np.float64  # exact for whole numbers of this size
            scores = np.where(alive, vectors.astype(kind) @ bucket.vectors.T.astype(kind), -np.inf)
        # the best rows under the lowest upper bound could serve every range, so none needs rows worse than these
        if len(bucket.ids) > top:
            need = np.maximum(need, reached(np.where(scores <= lowest[:, None], scores, -np.inf), top))
        need = np.maximum(need, np.finfo(scores.dtype).min)  # rows that are no candidates have minus infinity
        near = np.flatnonzero((scores >= need[:, None]) & (scores <= highest[:, None])).astype(np.int32)
        (anchor, row), score = np.divmod(near, np.int32(len(bucket.ids))), scores.ravel()[near]
        for k in range(low.shape[1]):
            fits = (score >= least[anchor, k]) & (score <= high[anchor, k])
            new = anchor[fits], np.full(fits.sum(), k, np.int32), bucket.ids[row[fits]], score[fits].astype(np.int64)
            found = leading([np.concatenate(c) for c in zip(found, new)], top)
        worst, size = low.copy(), np.zeros(low.shape, int)
        worst[found[0], found[1]] = found[3]  # the last of each range is its worst
        np.add.at(size, (found[0], found[1]), 1)
        least = np.where(size == top, worst, least)
    return found


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Neighbouring rows of one block, held rows and anchors apart."""
    for batch in batches:
        block, anchor = (np.asarray(batch.column(c).cast(pa.int64())) for c in ("block", "anchor"))
        bounds = np.flatnonzero((np.diff(block, prepend=-1) != 0) | (np.diff(anchor, prepend=-1) != 0)).tolist()
        for first, last in zip(bounds, [*bounds[1:], len(batch)]):
            yield int(block[first]), bool(anchor[first]), batch.slice(first, last - first)


def compare(top: int, same: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Index the rows of a block, which arrive first, and look up the anchors that follow."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, held, index = None, [], None
        for block, is_anchor, part in runs(batches):
            if block != now:
                now, held, index = block, [], None
            if not is_anchor:
                held.append(part)
                continue
            if index is None:
                rows = pa.Table.from_batches(held, part.schema).combine_chunks()
                column = {c: rows.column(c).combine_chunks() for c in ("id", "label", "vector")}
                vectors = np.floor(table(column["vector"]) * SCALE)
                index = buckets(np.asarray(column["id"]), np.asarray(column["label"]), vectors)
                held = []
            for first in range(0, len(part) if index else 0, TURN):
                turn = part.slice(first, TURN)
                queries = np.floor(table(turn.column("vector"), index[0].vectors.shape[1]) * SCALE)
                anchor, place, ids, scores = best_in_ranges(
                    index, np.asarray(turn.column("id")), np.asarray(turn.column("label")), queries,
                    table(turn.column("low"), filler=np.inf), table(turn.column("high"), filler=-np.inf), top, same)
                yield pa.RecordBatch.from_arrays(
                    [turn.column("key").take(pa.array(anchor)), pa.array(place, pa.int32()), pa.array(ids), pa.array(scores)], names=["key", "place", "id", "score"])

    return run


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """For each anchor's nearest rows of its label, the nearest rows of other labels that aren't too near.

    Scores are inner products of vectors in whole numbers (256ths, rounded
    down).  ``anchors`` is a condition on ``rows``.  An anchor's positives are
    its best ``positives`` other rows with its label.  For each of them come
    the best ``negatives`` rows of other labels whose score is ``low`` to
    ``high`` percent of the positive's.  Ties go to the smaller id.

    The rows are dealt into blocks that fit a task.  Each block sorts them into
    buckets by length, with sorted lists of their coordinates; a bucket too
    short for the score that an anchor needs is skipped, and of the others only
    rows in the feasible range of each of its focus coordinates are verified.
    Every anchor visits every block, so the work grows with anchors times rows.

    Rows without an id or label, and those whose vector is null or has a null
    or non-finite component, take no part.  Shorter vectors count as filled up
    with zeros.  A row never meets its own id; other rows that repeat an id
    count each for itself, identical anchors once.  Ids and labels are whole
    numbers; scores are exact below 2**53.  Other columns are ignored, and an
    empty table gives no rows.
    """
    ship_code_by_value()
    spark = rows.sparkSession
    finite = F.forall(vector_col, lambda x: F.abs(x) < float("inf"))  # false for nan, which is above all numbers
    usable = F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(finite, F.lit(False))
    columns = F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), F.col(vector_col).alias("vector")
    chosen = rows.where(usable & anchors).select(*columns).withColumn("key", F.xxhash64("id", "label", "vector"))
    chosen = stored(chosen.dropDuplicates(["key"]), "anchors")
    rows = rows.where(usable).select(*columns)
    count, width = rows.agg(F.count("*"), F.max(F.size("vector"))).first()
    blocks = max(1, -(-count * (width or 0) // HELD), min(spark.sparkContext.defaultParallelism, -(-count // BUCKET)))

    def search(queries: DataFrame, top: int, same: bool) -> DataFrame:
        """The best rows of all blocks in each range, numbered from 1."""
        held = rows.withColumns({"block": F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"), "anchor": F.lit(False)})
        queries = queries.withColumns({"block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "anchor": F.lit(True)})
        # some spare partitions, so that few tasks get two blocks
        dealt = held.unionByName(queries, allowMissingColumns=True).repartition(4 * blocks, "block").sortWithinPartitions("block", "anchor")
        found = dealt.mapInArrow(compare(top, same), "key long, place int, id long, score long")
        rank = F.row_number().over(Window.partitionBy("key", "place").orderBy(F.desc("score"), "id"))
        return found.withColumn("rank", rank).where(F.col("rank") <= top)

    everything = {"low": F.array(F.lit(float("-inf"))), "high": F.array(F.lit(float("inf")))}
    nearest = search(chosen.withColumns(everything), positives, True)
    nearest = stored(nearest.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("positives")), "positives")
    ranges = {
        "low": F.transform("positives", lambda p: F.ceil(p["score"] * low / 100).cast("double")),
        "high": F.transform("positives", lambda p: F.floor(p["score"] * high / 100).cast("double"))}
    found = search(chosen.join(nearest, "key").withColumns(ranges).drop("positives"), negatives, False)
    positive = F.get("positives", F.col("place"))
    return found.join(nearest, "key").join(chosen.select("key", F.col("id").alias("anchor_id")), "key").select(
        "anchor_id", positive["id"].alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))
