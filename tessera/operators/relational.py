"""Joins and set operations.

Spark decides by the size in bytes which side of a join it broadcasts; a hint
is given only where a limit already bounds the side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def latest_per_key(df: DataFrame, key: str | Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """One row per key: the values of ``cols`` on the row with the greatest ``order``.

    Nulls in ``cols`` are returned as they are stored on that row.  A partial
    aggregate (``max_by`` over a struct), so hot keys combine map-side.
    """
    keys = [key] if isinstance(key, str) else list(key)
    best = F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_best.{c}").alias(c) for c in cols])


def dictionary_join(facts: DataFrame, dictionary: DataFrame, key: str, value: str, order: str) -> DataFrame:
    """Look up ``value`` for each fact by ``key`` in a dictionary whose later
    entries (greatest ``order``) win; unknown keys keep the fact with null.

    The dictionary is reduced to one entry per key first.
    """
    latest = latest_per_key(dictionary, key, order, [value])
    return facts.join(latest, key, "left")


def cogroup(
    left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
    left_name: str = "left_values", right_name: str = "right_values",
) -> DataFrame:
    """One row per key on either side, with each side's sorted non-null values
    (duplicates kept); the absent side is an empty list.

    Each side is first reduced to (key, value, count) - a partial aggregate -
    then both are tagged, unioned and grouped once by key, so a key with many
    repeated values ships one row per distinct value.
    """
    from tessera.operators.aggregates import sorted_values_from_counts

    lt = left.schema[left_value].dataType
    rt = right.schema[right_value].dataType
    lh = left.groupBy(key, left_value).agg(F.count(F.lit(1)).alias("_n"))
    rh = right.groupBy(key, right_value).agg(F.count(F.lit(1)).alias("_n"))
    l_ = lh.select(F.col(key), F.col(left_value).alias("_l"), F.lit(None).cast(rt).alias("_r"), "_n")
    r_ = rh.select(F.col(key), F.lit(None).cast(lt).alias("_l"), F.col(right_value).alias("_r"), "_n")
    return (
        l_.unionByName(r_)
        .groupBy(key)
        .agg(
            sorted_values_from_counts(F.col("_l"), F.col("_n")).cast(f"array<{lt.simpleString()}>").alias(left_name),
            sorted_values_from_counts(F.col("_r"), F.col("_n")).cast(f"array<{rt.simpleString()}>").alias(right_name),
        )
    )


def subtract_keep_duplicates(a: DataFrame, b: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
    """Rows of ``a`` whose key (all columns by default) never occurs in ``b``.

    Unlike ``DataFrame.subtract`` this keeps ``a``'s duplicates; nulls match
    nulls.
    """
    cols = list(on) if on is not None else a.columns
    cond = None
    for c in cols:
        term = a[c].eqNullSafe(b[c])
        cond = term if cond is None else cond & term
    return a.join(b.select(*cols), cond, "left_anti")


def keep_most_frequent(df: DataFrame, col: str, k: int = 2) -> DataFrame:
    """Rows whose ``col`` value is among the k most frequent values.

    Values are ranked by count descending, ties by value ascending; nulls are
    ignored.  The k chosen values are a bounded set, so they are broadcast.
    """
    top = (
        df.where(F.col(col).isNotNull())
        .groupBy(col).count()
        .orderBy(F.desc("count"), F.asc(col))
        .limit(k)
        .select(col)
    )
    return df.join(F.broadcast(top), col, "left_semi").select(*df.columns)
