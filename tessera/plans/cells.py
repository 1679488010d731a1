"""Jobs over the cell mutation log ``cell_log(row_key, family, qualifier,
version, value, op)``: current cells, lookups, scans, deletes and a word
count stored as cells."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import cell_snapshots as S
from tessera.operators import cells as C
from tessera.operators.text import word_count
from tessera.session import new_run_dir, read_table
from tessera.sources import files

GET_KEYS = ["0000000000", "0000000001", "0000000002", "0000000003"]
PERSON_QUALIFIERS = ["name", "age", "sex", "city"]


def current(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.current_cells(read_table(spark, data_dir, "cell_log"))


def current_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fold the log into live cells and store them as a new snapshot in key order.

    The jobs below read the log, or the snapshot where they are given one.
    """
    out = out_dir or new_run_dir(spark, "current_cells")
    return S.write_snapshot(current(spark, data_dir), f"{out}/snapshot")


def cells_get_rows(spark: SparkSession, data_dir: str, keys: list[str] | None = None, snapshot: str | None = None) -> DataFrame:
    """All current cells of the given row keys."""
    keys = keys or GET_KEYS
    return S.snapshot_rows(spark, snapshot, keys) if snapshot else C.cells_get(current(spark, data_dir), keys)


def cells_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current person cells pivoted into one wide record per row key."""
    return C.cells_to_rows(current(spark, data_dir), PERSON_QUALIFIERS, "cf")


def cells_prefix_where(spark: SparkSession, data_dir: str, prefix: str = "000000") -> DataFrame:
    """Rows under a key prefix whose order type is '1' or who lack it."""
    return C.cells_prefix_where(current(spark, data_dir), prefix, "order", "order_type", "1", keep_missing=True)


def cells_prefix_scan(spark: SparkSession, data_dir: str, prefix: str = "00000000", snapshot: str | None = None) -> DataFrame:
    """Name and age cells of rows under a key prefix."""
    cells = S.snapshot_prefix(spark, snapshot, prefix) if snapshot else current(spark, data_dir)
    return C.cells_prefix_scan(cells, prefix, "cf", ["name", "age"])


def cells_range_scan(spark: SparkSession, data_dir: str, start: str = "0000000010", stop: str = "0000000040",
                     snapshot: str | None = None) -> DataFrame:
    """Current cells with start <= row_key < stop."""
    return S.snapshot_range(spark, snapshot, start, stop) if snapshot else C.cells_range_scan(current(spark, data_dir), start, stop)


def cells_delete_prefix(spark: SparkSession, data_dir: str, prefix: str = "00000001") -> DataFrame:
    """Current cells left after removing rows under a key prefix."""
    return C.cells_delete_prefix(current(spark, data_dir), prefix)


def row_field_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row key's current 'cf' cells as a field map."""
    return C.hash_entries(current(spark, data_dir), "cf")


def cells_table_admin(spark: SparkSession, data_dir: str, database: str = "tessera") -> DataFrame:
    """Create a cell table, load the current cells, drop and recreate it,
    load again, and return the table: one load of current cells."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    name = f"`{database}`.`cells_{uuid.uuid4().hex[:12]}`"
    cells = current(spark, data_dir)
    C.cells_table(spark, name, "create", ["cf", "order"])
    cells.select("row_key", "qualifier", "version", "value", "family").write.insertInto(name)
    C.cells_table(spark, name, "recreate", ["cf", "order"])
    cells.select("row_key", "qualifier", "version", "value", "family").write.insertInto(name)
    return spark.table(name).select(*C.CELL_COLUMNS)


def cell_word_count(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Word counts of all posts stored as cells: row key = word, cf:ct = count.

    The cells are upserted into the table that earlier runs left in ``out_dir``.
    Each run writes a snapshot of its own, named by its start time, and the
    newest one is the table; none is read and written at once.
    """
    out = out_dir or new_run_dir(spark, "cell_word_count")
    version = int(spark.sql("SELECT unix_millis(current_timestamp())").first()[0])
    counts = word_count(read_table(spark, data_dir, "posts"), "text", empties="drop")
    puts = counts.select(
        F.col("word").alias("row_key"), F.lit("cf").alias("family"), F.lit("ct").alias("qualifier"),
        F.lit(version).cast("bigint").alias("version"), F.col("count").cast("string").alias("value"),
    )
    schema = "row_key string, family string, qualifier string, version bigint, value string"
    # a first, empty snapshot, so that there always is one to read
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{out}/cells/run=0")
    runs = spark.read.schema(f"{schema}, run bigint").parquet(f"{out}/cells")
    newest = runs.agg(F.max("run")).first()[0] or 0
    table = files.materialize(C.cells_upsert(runs.where(F.col("run") == newest).drop("run"), puts), f"{out}/cells/run={version}")
    return table.select("row_key", "family", "qualifier", "value")


def member_cell_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Put the name and age of all members into the table of current cells.

    The existing cells are stored first, and the result is a snapshot of its
    own.  Puts are newer than any cell, so they replace equal ones and leave
    the others.
    """
    out = out_dir or new_run_dir(spark, "member_cell_upsert")
    cells = files.materialize(current(spark, data_dir), f"{out}/before")
    version = (cells.agg(F.max("version")).first()[0] or 0) + 1
    key = F.col("member_id").cast("string")
    members = read_table(spark, data_dir, "members").select(
        F.when(F.length(key) < 10, F.lpad(key, 10, "0")).otherwise(key).alias("row_key"), "name", "age")
    puts = C.cells_from_rows(members, "row_key", ["name", "age"]).withColumn("version", F.lit(version).cast("bigint"))
    return files.materialize(C.cells_upsert(cells, puts), f"{out}/after").select("row_key", "family", "qualifier", "value")


CURRENT_CELLS_SQL = """
SELECT row_key, family, qualifier, w.version AS version, w.value AS value FROM (
  SELECT row_key, family, qualifier,
         max({'version': version, 'is_put': CASE WHEN op = 'put' THEN 1 ELSE 0 END, 'value': value}) AS w
  FROM cell_log GROUP BY ALL) WHERE w.is_put = 1
"""

CELLS_SQL = {
    "current_cells": CURRENT_CELLS_SQL,
    "cells_get_rows": f"""SELECT * FROM ({CURRENT_CELLS_SQL})
        WHERE row_key IN ('0000000000', '0000000001', '0000000002', '0000000003')""",
    "cells_to_rows": f"""
        SELECT row_key,
          max(value) FILTER (WHERE qualifier = 'name') AS name, max(value) FILTER (WHERE qualifier = 'age') AS age,
          max(value) FILTER (WHERE qualifier = 'sex') AS sex, max(value) FILTER (WHERE qualifier = 'city') AS city
        FROM ({CURRENT_CELLS_SQL}) WHERE family = 'cf' AND qualifier IN ('name', 'age', 'sex', 'city') GROUP BY row_key""",
    "cells_prefix_where": f"""
        WITH c AS ({CURRENT_CELLS_SQL})
        SELECT * FROM c WHERE starts_with(row_key, '000000') AND row_key NOT IN (
          SELECT row_key FROM c WHERE family = 'order' AND qualifier = 'order_type' AND value IS DISTINCT FROM '1')""",
    "cells_prefix_scan": f"""SELECT * FROM ({CURRENT_CELLS_SQL})
        WHERE starts_with(row_key, '00000000') AND family = 'cf' AND qualifier IN ('name', 'age')""",
    "cells_range_scan": f"""SELECT * FROM ({CURRENT_CELLS_SQL})
        WHERE row_key >= '0000000010' AND row_key < '0000000040'""",
    "cells_delete_prefix": f"SELECT * FROM ({CURRENT_CELLS_SQL}) WHERE NOT starts_with(row_key, '00000001')",
    "row_field_maps": f"""SELECT row_key, map_from_entries(list({{'k': qualifier, 'v': value}})) AS fields
        FROM ({CURRENT_CELLS_SQL}) WHERE family = 'cf' GROUP BY row_key""",
    "cells_table_admin": CURRENT_CELLS_SQL,
}

CELLS_SQL["member_cell_upsert"] = f"""
    WITH m AS (SELECT CASE WHEN length(member_id::VARCHAR) < 10 THEN lpad(member_id::VARCHAR, 10, '0') ELSE member_id::VARCHAR END AS row_key, name, age
               FROM members),
    p AS (SELECT row_key, 'cf' AS family, 'name' AS qualifier, name AS value FROM m WHERE name IS NOT NULL
          UNION ALL SELECT row_key, 'cf', 'age', age::VARCHAR FROM m WHERE age IS NOT NULL)
    SELECT row_key, family, qualifier, value FROM ({CURRENT_CELLS_SQL}) c
    WHERE NOT EXISTS (FROM p WHERE p.row_key = c.row_key AND p.family = c.family AND p.qualifier = c.qualifier)
    UNION ALL SELECT * FROM p"""
