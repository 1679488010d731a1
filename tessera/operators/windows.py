"""Window-style results computed without sending a whole group to one task.

``Window.partitionBy(k)`` places every row of a key in one task.  With a key
that holds a third of the data that task does a third of the work, so the
operators here pre-aggregate per key (partial aggregation) and join the small
per-key result back, or number rows over range partitions that split a hot
key across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def partition_count(df: DataFrame, by: Sequence[str], col: str, name: str = "num") -> DataFrame:
    """Every row plus the number of non-null ``col`` values in its group.

    Same result as ``count(col) over (partition by ...)``, computed as a
    partial aggregate joined back on the group key.
    """
    counts = df.groupBy(*by).agg(F.count(col).alias(name))
    return df.join(counts, list(by), "left").select(*df.columns, name)


def rank_desc(df: DataFrame, by: Sequence[str], score: str, name: str = "rank") -> DataFrame:
    """``rank()`` by descending score within groups, nulls last, ties shared.

    rank = 1 + rows of the group with a strictly higher score.  Built from a
    (group, score) histogram, which is pre-aggregated map-side, then joined
    back; nulls rank after every non-null score of the group.
    """
    hist = df.groupBy(*by, score).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy(F.desc_nulls_last(score)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.withColumn(name, (F.coalesce(F.sum("_n").over(w), F.lit(0)) + 1).cast("int")).drop("_n")
    keys = list(by) + [score]
    r = ranks.alias("_r")
    joined = df.alias("_d").join(r, _null_safe_on(df.alias("_d"), r, keys), "left")
    return joined.select(*[F.col(f"_d.{c}") for c in df.columns], F.col(f"_r.{name}"))


def row_number_by_ranges(
    df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "number", partitions: int | None = None
) -> DataFrame:
    """``row_number()`` within groups, computed over range partitions.

    1. Range-partition on (group, order) so a hot group spans many tasks,
       sort inside each partition and tag every row with its partition id
       and a position that increases along the sorted partition.
    2. Store that (a reliable checkpoint) so later steps see the same tags.
    3. Count rows per (partition, group) - a small table - and turn the
       counts into each partition's starting offset per group.
    4. number = offset + position within the partition's run of the group.

    ``order`` must make rows unique up to identical rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    key = [F.col(c) for c in by] + list(order)
    # without a fixed count, adaptive execution may merge small adjacent
    # ranges; merged ranges stay in key order, which is all the ids need
    ranged = df.repartitionByRange(partitions, *key) if partitions else df.repartitionByRange(*key)
    ranged = ranged.sortWithinPartitions(*key)
    tagged = ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id())
    stored = tagged.checkpoint(eager=True)
    runs = stored.groupBy("_pid", *by).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    o = offsets.alias("_o")
    s = stored.alias("_s")
    cond = _null_safe_on(s, o, list(by) + ["_pid"])
    joined = s.join(o, cond, "inner")
    number = (F.col("_o._before") + (F.col("_s._pos") - F.col("_o._first")) + 1).cast("int")
    return joined.select(*[F.col(f"_s.{c}") for c in df.columns], number.alias(name))


def row_number_within(df: DataFrame, by: Sequence[str], order: Sequence[Column], name: str = "row_number") -> DataFrame:
    """Plain ``row_number()`` over a window, for groups known to be small."""
    return df.withColumn(name, F.row_number().over(Window.partitionBy(*by).orderBy(*order)))
