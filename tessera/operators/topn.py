"""Sorts, global top-k and per-group top-N.

Per-group limits filter directly on ``row_number()`` so that Spark plans a
``WindowGroupLimit``: each task keeps only its local best n rows per group
before the shuffle, which bounds the data a hot group sends to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _cols(cols: Sequence[ColumnOrName]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def top_k(df: DataFrame, order: Sequence[ColumnOrName], k: int = 5) -> DataFrame:
    """Global first k rows under ``order`` (planned as TakeOrderedAndProject)."""
    return df.orderBy(*_cols(order)).limit(k)


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[ColumnOrName], n: int, rank_col: str | None = None
) -> DataFrame:
    """The first n rows of each group under ``order`` (give a unique tie-breaker)."""
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    name = rank_col or "_rn"
    out = df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)
    return out if rank_col else out.drop(name)


def smallest_per_key(df: DataFrame, key: str, value: str, n: int = 2) -> DataFrame:
    """The n smallest non-null values of each key, one row each."""
    vals = df.where(F.col(value).isNotNull()).select(key, value)
    return top_n_per_group(vals, [key], [F.asc(value)], n)


def smallest_list_per_key(df: DataFrame, key: str, value: str, n: int = 2, name: str = "values") -> DataFrame:
    """The n smallest non-null values of each key as one ascending list.

    The list is built after the per-key limit, so it never exceeds n.
    """
    return (
        smallest_per_key(df, key, value, n)
        .groupBy(key)
        .agg(F.sort_array(F.collect_list(value)).alias(name))
    )


def secondary_sort(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Cluster rows by ``partition_by`` and order each partition by ``order_by``.

    Used ahead of a partitioned write so that every output file is sorted.
    Range partitioning on the full sort key splits a hot group (one big year)
    over several tasks instead of sending it to one.
    """
    key = [F.col(c) for c in partition_by] + _cols(order_by)
    return df.repartitionByRange(*key).sortWithinPartitions(*key)
