"""A training mix that meets target shares of sources, languages and topics."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text_arrays as ta
from tessera.llm.tables import discard, documents, stored
from tessera.operators.udfs import ship_code_by_value

TOPICS = 8
#: Slots that words are hashed to, rounds of k-means at most.
SLOTS, TURNS = 256, 25
#: Shares are raised to this power, which lifts the small ones.
TEMPER = 0.85
#: Part of all tokens that the mix should have.
BUDGET = 0.6
ROUNDS, CLOSE = 30, 1e-6
#: Sums over texts are kept in whole multiples of 1 / UNIT.
UNIT = 1 << 24


def word_counts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words of each text, in all and by hash slot."""
    starts, ends, owner = ta.runs(ta.not_space(data), offsets)
    slot = (ta.RollingHash(data)(starts, ends) % np.uint64(SLOTS)).astype(np.int64)
    texts = len(offsets) - 1
    return np.bincount(owner, minlength=texts), np.bincount(owner * SLOTS + slot, minlength=texts * SLOTS).reshape(texts, SLOTS)


def word_shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's number of words, and the square roots of its slots' shares of them."""
    for batch in batches:
        for first, last, data, offsets in ta.slices(batch.column("text")):
            tokens, counts = word_counts(data, offsets)
            shares = np.sqrt(counts / np.maximum(tokens, 1)[:, None]).astype(np.float32)
            rows = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays(
                [rows.column(c) for c in ("doc_id", "source", "lang")] + [pa.array(tokens, pa.int64()), pa.array([x.tobytes() for x in shares], pa.binary())],
                names=["doc_id", "source", "lang", "tokens", "shares"])


def share_table(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("shares").to_pylist()), np.float32).reshape(-1, SLOTS)


def directions(shares: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """What sets each text's words apart from the usual ones, at unit length."""
    apart = shares - usual
    return apart / np.maximum(np.linalg.norm(apart, axis=1, keepdims=True), 1e-9)


def share_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total, texts = np.zeros((1, SLOTS)), np.zeros(1)
    for batch in batches:
        total += share_table(batch).sum(0, dtype=float)
        texts += len(batch)
    yield sums(total, texts)


def farthest(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The text of each task that is least like any centre so far."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual, centres = model.value
        best = None
        for batch in batches:
            if len(batch):
                points = directions(share_table(batch), usual)
                likeness = (points @ centres.T).max(1)
                at = likeness.argmin()
                if best is None or likeness[at] < best[0]:
                    best = likeness[at], points[at]
        if best:
            yield pa.RecordBatch.from_arrays([pa.array([best[0]], pa.float32()), pa.array([best[1].tobytes()], pa.binary())], names=["likeness", "point"])

    return run


def topic_sums(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each centre, the sum of the task's texts that are nearest to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual, centres = model.value
        total, texts = np.zeros(centres.shape), np.zeros(len(centres))
        for batch in batches:
            points = directions(share_table(batch), usual)
            own = np.eye(len(centres), dtype=np.float32)[(points @ centres.T).argmax(1)]
            total += own.T @ points
            texts += own.sum(0)
        yield sums(total, texts)

    return run


def sums(vectors: np.ndarray, texts: np.ndarray) -> pa.RecordBatch:
    """One row for each number; the texts of each vector come behind its slots.

    Whole multiples of a small unit add up to the same total in any order.
    """
    numbers = np.rint(np.hstack([vectors, texts[:, None]]) * UNIT).astype(np.int64)
    topic, slot = np.indices(numbers.shape, np.int32)
    return pa.RecordBatch.from_arrays([pa.array(topic.ravel()), pa.array(slot.ravel()), pa.array(numbers.ravel())], names=["topic", "slot", "total"])


def fit_topics(shares: DataFrame, topics: int) -> tuple[np.ndarray, np.ndarray]:
    """Usual word shares, and the centres of a spherical k-means over all texts.

    Tasks add up their texts and Spark adds up the tasks, so the driver gets
    one number for each centre and slot, however many tasks there are.
    """
    spark = shares.sparkSession

    def added(step: Callable, rows: int) -> np.ndarray:
        parts = shares.select("shares").mapInArrow(step, "topic int, slot int, total long")
        out = np.zeros((rows, SLOTS + 1))
        for topic, slot, total in parts.groupBy("topic", "slot").agg(F.sum("total")).collect():
            out[topic, slot] = total / UNIT
        return out

    centres = np.zeros((topics, SLOTS), np.float32)
    *total, texts = added(share_sums, 1)[0]
    if not texts:
        return centres[0], centres
    usual = (np.array(total) / texts).astype(np.float32)
    for k in range(topics):  # far from those before
        model = spark.sparkContext.broadcast((usual, centres[:max(k, 1)].copy()))
        points = shares.select("shares").mapInArrow(farthest(model), "likeness float, point binary")
        centres[k] = np.frombuffer(points.agg(F.min(F.struct("likeness", "point"))).first()[0].point, np.float32)
    for _ in range(TURNS):
        total = added(topic_sums(spark.sparkContext.broadcast((usual, centres))), topics)[:, :SLOTS]
        length = np.linalg.norm(total, axis=1, keepdims=True)
        new = np.where(length > 1e-6, total / np.maximum(length, 1e-6), centres).astype(np.float32)
        moved, centres = abs(new - centres).max(), new
        if moved < CLOSE:
            break
    return usual, centres


def assign_topics(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        usual, centres = model.value
        for batch in batches:
            topic = (directions(share_table(batch), usual) @ centres.T).argmax(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c) for c in ("doc_id", "source", "lang")] + [pa.array(topic, pa.int32()), batch.column("tokens")],
                names=["doc_id", "source", "lang", "topic", "tokens"])

    return run


def tempered(cells: DataFrame, column: str, power: float) -> DataFrame:
    """Target share of each value: its share of the tokens, raised to a power and scaled to 1."""
    totals = cells.groupBy(column).agg(F.sum("tokens").cast("double").alias("t")).where("t > 0").withColumn("t", F.pow("t", F.lit(power)))
    whole = totals.agg(F.sum("t")).first()[0] or 1.0
    return totals.select(column, (F.col("t") / whole).alias(f"{column}_share"))


def attainable(tokens: dict, shares: dict, budget: float) -> dict:
    """Tokens to draw of each value: in proportion to its share, but no more than it has."""
    left, wanted, scale = budget * sum(tokens.values()), sum(shares.values()), {}
    for value in sorted(tokens, key=lambda v: tokens[v] / shares[v]):  # those that run out first come first
        scale[value] = min(float(tokens[value]), left * shares[value] / wanted)
        left, wanted = left - scale[value], wanted - shares[value]
    return scale


def rake(sources: DataFrame, langs: dict, topics: dict, factors: tuple[dict, dict], limit: bool = False) -> DataFrame:
    """Weights for the cells of (source, lang, topic), so that all marginals are met.

    Iterative proportional fitting: the cells are scaled to the target of each
    source, language and topic in turn until nothing moves.  With ``limit`` no
    weight exceeds 1, and the other cells of the same source, language and
    topic make up for what is cut off.  Sources may be
    many, so each is a row with its target and its cells, one for each language and topic at
    most, and its factor is computed there; only sums over (lang, topic), a
    small table, come to the driver.  ``factors`` of languages and topics are
    where the scaling starts, and are left where it ends.
    """
    by_lang, by_topic = factors

    def without_full(state: Column, cell: Column) -> Column:
        """Take a cell out of what is left to scale if its weight would pass 1; the last one always stays."""
        full = F.struct((state["need"] - cell["tokens"]).alias("need"), (state["have"] - cell["tokens"] * cell["factor"]).alias("have"), (state["left"] - 1).alias("left"))
        return F.when((state["left"] > 1) & (state["need"] * cell["factor"] > state["have"]), full).otherwise(state)

    def scaled() -> DataFrame:
        """One row per cell, with its weight; each source meets its target."""
        lang, topic = (F.create_map(*(F.lit(x) for pair in values.items() for x in pair)) for values in (by_lang, by_topic))
        factor = F.transform("cells", lambda c: F.struct((lang[c["lang"]] * topic[c["topic"]]).alias("factor"), c["lang"], c["topic"], c["tokens"]))
        rows = sources.withColumn("cells", F.sort_array(factor, asc=False) if limit else factor)  # those that fill up first come first
        have = F.aggregate("cells", F.lit(0.0), lambda total, c: total + c["tokens"] * c["factor"])
        start = F.struct(F.col("source_share").alias("need"), have.alias("have"), F.size("cells").alias("left"))
        own = F.aggregate("cells", start, without_full, lambda state: state["need"] / state["have"]) if limit else F.col("source_share") / have
        rows = rows.withColumn("source_factor", own)
        weight = F.col("source_factor") * F.col("factor")
        return rows.select("source", "source_factor", F.inline("cells")).select(
            "source", "lang", "topic", "tokens", (F.least(F.lit(1.0), weight) if limit else weight).alias("weight"))

    for _ in range(ROUNDS):
        drawn = {(r[0], r[1]): r[2] for r in scaled().groupBy("lang", "topic").agg(F.sum(F.col("tokens") * F.col("weight"))).collect()}
        moved = 0.0
        for values, shares, at in ((by_lang, langs, 0), (by_topic, topics, 1)):
            total = dict.fromkeys(values, 0.0)
            for cell, tokens in drawn.items():
                total[cell[at]] += tokens
            scale = {v: shares[v] / total[v] for v in values}
            for value in values:
                values[value] *= scale[value]
                moved = max(moved, abs(scale[value] - 1))
            drawn = {cell: tokens * scale[cell[at]] for cell, tokens in drawn.items()}
        if moved < CLOSE:
            break
    return scaled()


def calibrated(values: DataFrame, budget: float) -> DataFrame:
    """Probabilities in proportion to the weights, at most 1, that keep the budgeted part of the tokens."""
    total, top = values.agg(F.sum("tokens"), F.max("weight")).first()
    if not total:
        return values.withColumn("probability", F.lit(1.0))
    low, high = 0.0, None
    scales = [budget / top * 2.0**k for k in range(0, 60, 2)]
    for _ in range(5):  # narrow the scale down; each look is one pass over the values
        kept = values.agg(*(F.sum(F.col("tokens") * F.least(F.lit(1.0), F.col("weight") * s)) for s in scales)).first()
        reached = [s for s, k in zip(scales, kept) if k >= budget * total]
        high = reached[0] if reached else scales[-1]
        low = max([low, *(s for s in scales if s < high)])
        scales = [low + (high - low) * k / 30 for k in range(1, 31)]
    return values.withColumn("probability", F.least(F.lit(1.0), F.col("weight") * high))


def sampling_chances(cells: DataFrame, budget: float, temper: float) -> DataFrame:
    """Raked weights of all cells, and probabilities with which the sample meets the marginals.

    Where some cell would have to be drawn more than once, the probabilities
    are raked anew with 1 as their limit.
    """
    targets = {c: tempered(cells, c, temper) for c in ("source", "lang", "topic")}
    langs, topics = ({r[0]: r[1] for r in targets[c].collect()} for c in ("lang", "topic"))
    if not langs:
        return cells.withColumns({"weight": F.lit(1.0), "probability": F.lit(1.0)})
    factors = dict.fromkeys(langs, 1.0), dict.fromkeys(topics, 1.0)
    sources = cells.groupBy("source").agg(F.collect_list(F.struct("lang", "topic", "tokens")).alias("cells"), F.sum("tokens").alias("tokens"))
    sources = stored(sources.join(targets["source"], "source"), "mix-cells")
    weights = stored(rake(sources, langs, topics, factors), "mix-weights")
    total, top = weights.agg(F.sum("tokens"), F.max("weight")).first()
    if top * total * budget <= 1:
        return weights.withColumn("probability", F.col("weight") * F.lit(total * budget))

    sums = weights.groupBy("lang", "topic").agg(F.sum("tokens")).collect()
    have = dict.fromkeys(langs, 0), dict.fromkeys(topics, 0)
    for lang, topic, tokens in sums:
        have[0][lang] += tokens
        have[1][topic] += tokens
    drawn = calibrated(sources.withColumn("weight", F.col("source_share") / F.col("tokens")), budget)
    drawn = stored(drawn.select("source", "cells", (F.col("tokens") * F.col("probability")).alias("source_share")), "mix-targets")
    drawn = rake(drawn, attainable(have[0], langs, budget), attainable(have[1], topics, budget), factors, limit=True)
    return weights.join(drawn.select("source", "lang", "topic", F.col("weight").alias("probability")), ["source", "lang", "topic"])


def marked(column: str) -> Column:
    """A text that is never null: nulls become empty, and all others, empty ones too, begin with a mark."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("")).alias(column)


def unmarked(column: str) -> Column:
    return F.when(F.col(column) != "", F.substring(column, 2, 1 << 30)).alias(column)


def mixed_sample(docs: DataFrame, budget: float = BUDGET, temper: float = TEMPER, topics: int = TOPICS, seed: int = 42) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target shares of the tokens.

    Every document gets a topic, the nearest of some centres that were fitted
    on all documents with words.  Tokens (words) are counted for each
    source, language and topic, raked to the target marginals, and the weights
    become probabilities.  None exceeds 1: a source, language or topic that has
    too few tokens for its target is taken whole, and the others share the rest
    of the budget in proportion to their targets.  A document is drawn by a hash of its id, so the
    sample is repeatable.  Targets are the present shares with the small ones
    lifted (``temper``; 1 leaves them as they are).

    Returns per document its topic, tokens, weight (relative to its present
    share), probability and whether it is selected.  Null sources and languages
    count as values of their own.  Documents without words weigh nothing in any
    share and are always selected.  Rows with equal ids share one draw, other
    columns are ignored, an empty table gives no rows.
    """
    ship_code_by_value()
    spark = docs.sparkSession
    rows = docs.select("doc_id", marked("source"), marked("lang"), F.col("text").cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    shares = stored(rows.mapInArrow(word_shares, f"doc_id {id_type}, source string, lang string, tokens long, shares binary"), "word-shares")
    model = spark.sparkContext.broadcast(fit_topics(shares.where("tokens > 0"), topics))
    sized = stored(shares.mapInArrow(assign_topics(model), f"doc_id {id_type}, source string, lang string, topic int, tokens long"), "document-topics")
    discard(shares)

    cells = stored(sized.groupBy("source", "lang", "topic").agg(F.sum("tokens").alias("tokens")).where("tokens > 0"), "mix-tokens")
    weights = stored(sampling_chances(cells, budget, temper), "mix-chances")
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / F.lit(float(1 << 40))
    chance = F.when(F.col("tokens") > 0, F.coalesce("probability", F.lit(1.0))).otherwise(1.0)
    return sized.join(weights.select("source", "lang", "topic", "weight", "probability"), ["source", "lang", "topic"], "left").select(
        "doc_id", unmarked("source"), unmarked("lang"), "topic", "tokens", (F.col("weight") * total).alias("weight"), chance.alias("probability"), (draw < chance).alias("selected"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its sampling probability and whether the mix has it."""
    return mixed_sample(documents(spark, data_dir))
