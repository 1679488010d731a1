"""Stored cell tables in key order, so that scans open only the files they need.

A snapshot is a folder with two tables: ``cells``, cut into ranges of row keys
(one folder for each, ``part=N``), and ``ranges``, the first and last key of
each part.  A scan looks its parts up in ``ranges`` and filters by ``part``,
which Spark resolves before it opens any file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.cells import CELL_COLUMNS, COORDS


def write_snapshot(cells: DataFrame, path: str, parts: int | None = None) -> DataFrame:
    """Store cells in key order at ``path``, a new folder, and return them from there.

    Without ``parts``, adaptive execution chooses their number by size.  A row
    with very many cells may run over several parts.
    """
    order = [F.col(c) for c in COORDS]
    dealt = cells.select(*CELL_COLUMNS)
    dealt = dealt.repartitionByRange(parts, *order) if parts else dealt.repartitionByRange(*order)
    dealt = dealt.withColumn("part", F.spark_partition_id()).sortWithinPartitions("part", *order)
    dealt.write.partitionBy("part").parquet(f"{path}/cells")
    stored = _cells(cells.sparkSession, path)
    stored.groupBy("part").agg(F.min("row_key").alias("first"), F.max("row_key").alias("last")).write.parquet(f"{path}/ranges")
    return stored.drop("part")


def _cells(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("row_key string, family string, qualifier string, version long, value string, part int").parquet(f"{path}/cells")


def _scan(spark: SparkSession, path: str, meets: Column) -> DataFrame:
    """The cells of all parts whose range meets a condition on ``first`` and ``last``.

    Parts are numbered in key order, so those of one key range are neighbours
    and two numbers name them.
    """
    ranges = spark.read.schema("part int, first string, last string").parquet(f"{path}/ranges")
    low, high = ranges.where(meets).agg(F.min("part"), F.max("part")).first()
    cells = _cells(spark, path)
    return cells.where(F.lit(False) if low is None else F.col("part").between(low, high)).drop("part")


def snapshot_range(spark: SparkSession, path: str, start: str, stop: str) -> DataFrame:
    """Cells with ``start <= row_key < stop`` in binary order."""
    found = _scan(spark, path, (F.col("last") >= start) & (F.col("first") < stop))
    return found.where((F.col("row_key") >= start) & (F.col("row_key") < stop))


def snapshot_prefix(spark: SparkSession, path: str, prefix: str) -> DataFrame:
    """Cells of all row keys that start with ``prefix``."""
    found = _scan(spark, path, (F.col("last") >= prefix) & (F.substring("first", 1, len(prefix)) <= prefix))
    return found.where(F.col("row_key").startswith(prefix))


def snapshot_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Cells of the given row keys; the parts between the least and the greatest key are searched."""
    if not keys:
        return _cells(spark, path).where(F.lit(False)).drop("part")
    found = _scan(spark, path, (F.col("last") >= min(keys, key=str.encode)) & (F.col("first") <= max(keys, key=str.encode)))
    return found.where(F.col("row_key").isin(keys))
