"""Grouped and ungrouped aggregates built from Spark's own aggregate functions.

Every aggregate here has a partial (map-side) form, so a hot key is
combined inside each task before anything is shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F



def keyed_stats(df: DataFrame, key: str, value: str) -> DataFrame:
    """Sum, max, min and count of non-null values per key, in one pass."""
    v = F.col(value)
    return df.groupBy(key).agg(
        F.sum(v).cast("bigint").alias("sum"), F.max(v).alias("max"), F.min(v).alias("min"), F.count(v).alias("count")
    )


def keyed_average(df: DataFrame, key: str, value: str, truncate: bool = True, name: str = "avg") -> DataFrame:
    """Per-key mean; ``truncate`` keeps the whole-number quotient."""
    v = F.col(value)
    if truncate:
        avg = F.expr(f"sum(`{value}`) div count(`{value}`)")
    else:
        avg = F.avg(v)
    return df.groupBy(key).agg(avg.alias(name))


def group_values(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """All non-null values of each key as one ascending list, duplicates kept."""
    return df.groupBy(key).agg(F.sort_array(F.collect_list(value)).alias(name))


def group_count(df: DataFrame, key: str, col: str, name: str = "count") -> DataFrame:
    """Non-null values of ``col`` per group."""
    return df.groupBy(key).agg(F.count(col).alias(name))


def global_totals(df: DataFrame, expr: Column) -> DataFrame:
    """Ungrouped row count and sum of an expression."""
    return df.agg(F.count(F.lit(1)).alias("count"), F.sum(expr).alias("sum"))


def full_grid_counts(df: DataFrame, row_key: str, col_key: str, name: str = "count") -> DataFrame:
    """Counts for every (row_key, col_key) pair of the observed values, zeros included.

    The distinct values of both columns, each taken from all of ``df``, are
    crossed - that product is the result - and the counts are joined to it.
    Null values take no part.
    """
    rows, cols = (df.where(F.col(c).isNotNull()).select(c).distinct() for c in (row_key, col_key))
    counts = df.groupBy(row_key, col_key).agg(F.count(F.lit(1)).alias(name))
    return rows.crossJoin(cols).join(counts, [row_key, col_key], "left").select(
        row_key, col_key, F.coalesce(name, F.lit(0)).cast("bigint").alias(name))


def observe_metrics(df: DataFrame, name: str, metrics: Sequence[Column]) -> tuple[DataFrame, Observation]:
    """Attach side metrics gathered while ``df`` is written or read once."""
    obs = Observation(name)
    return df.observe(obs, *metrics), obs


def sorted_values_from_counts(value: Column, count: Column) -> Column:
    """Aggregate expression: all values of a group ascending with duplicates,
    from rows that each carry a distinct value and its count (nulls skipped)."""
    pieces = F.when(value.isNotNull(), F.struct(value.alias("v"), count.alias("n")))
    hist = F.sort_array(F.collect_list(pieces))
    return F.flatten(F.transform(hist, lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))


def sorted_list_from_histogram(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Per key, all non-null values ascending with duplicates.

    Counts each (key, value) first - a partial aggregate - and expands the
    histogram into the list, so the shuffle carries one row per distinct
    value instead of one per input row.  Keys with only nulls get [].
    """
    typ = df.schema[value].dataType.simpleString()
    hist = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    return hist.groupBy(key).agg(
        sorted_values_from_counts(F.col(value), F.col("_n")).cast(f"array<{typ}>").alias(name))
