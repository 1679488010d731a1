"""Catalog, file-format and record-conversion jobs over ``members``.

Each run writes into fresh, uniquely named tables or folders, so reruns
never append to (or remove) what an earlier run produced.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.maps import map_to_record, record_to_map
from tessera.operators.cells import cells_from_rows
from tessera.session import new_run_dir, read_table, table_path
from tessera.sources import catalog, files

ESTATE_TABLES = (
    "camera_lines", "topic_records", "readings", "locations", "access_log",
    "posts", "members", "exam_scores", "cell_log", "samples",
)


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


def people_from_json(spark: SparkSession, json_path: str) -> DataFrame:
    """People records from JSON lines with an inferred schema, answered as
    ``select *`` over a temporary view."""
    people = files.read_json(spark, json_path)
    return catalog.sql_over_views(spark, "SELECT * FROM people", people=people)


def catalog_table_load(spark: SparkSession, data_dir: str, database: str = "tessera") -> DataFrame:
    """Create a (name, age) table, append one row per member and read it back.

    The same rows are also saved as a managed table.  Table names carry a
    run id, so one run's output is exactly one load.
    """
    run = uuid.uuid4().hex[:12]
    rows = _members(spark, data_dir).select("name", "age")
    table = catalog.create_and_insert(spark, database, f"people_{run}", "name STRING, age INT", rows)
    catalog.save_as_table(rows.select("name", F.col("age").cast("int")), f"`{database}`.`people_saved_{run}`")
    return table


def catalog_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the estate tables as views and list every view's columns
    from the catalog as (table, column, type) rows."""
    rows = []
    for name in ESTATE_TABLES:
        view = f"estate_{name}"
        spark.read.parquet(table_path(data_dir, name)).createOrReplaceTempView(view)
        for col in spark.catalog.listColumns(view):
            rows.append((name, col.name, col.dataType))
    return spark.createDataFrame(rows, "table string, column string, type string")


def parquet_append_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append members to a fresh Parquet folder twice and read it back:
    append mode doubles every row."""
    out = (out_dir or new_run_dir(spark, "parquet_append_snapshot")) + "/members"
    m = _members(spark, data_dir)
    files.write_parquet(m, out, mode="append")
    files.write_parquet(m, out, mode="append")
    return spark.read.parquet(out)


def preview_table(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Any five members of the catalog view as 'member_id-name' lines."""
    _members(spark, data_dir).createOrReplaceTempView("estate_members")
    return catalog.preview_table(spark, "estate_members", "member_id", "name", n)


def member_field_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member as a string field map, and the record restored from it."""
    m = _members(spark, data_dir)
    mapped = m.select(record_to_map(m, ["member_id", "name", "age"]).alias("fields"))
    back = map_to_record(F.col("fields"), {"member_id": "bigint", "name": "string", "age": "bigint"})
    return mapped.select(back["member_id"].alias("member_id"), "fields", back["name"].alias("name"), back["age"].alias("age"))


def member_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One 'cf' cell per non-null member column, keyed by the zero-padded id."""
    m = _members(spark, data_dir)
    key = F.lpad(F.col("member_id").cast("string"), 20, "0")
    return cells_from_rows(m.withColumn("row_key", key), "row_key", ["name", "age"], family="cf")


CATALOG_SQL = {
    "catalog_table_load": "SELECT name, CAST(age AS INTEGER) AS age FROM members",
    "parquet_append_snapshot": "SELECT * FROM members UNION ALL SELECT * FROM members",
    "member_field_maps": """
        SELECT member_id,
          map_from_entries(list_filter([
            {'key': 'member_id', 'value': CAST(member_id AS VARCHAR)},
            {'key': 'name', 'value': name},
            {'key': 'age', 'value': CAST(age AS VARCHAR)}], lambda x: x.value IS NOT NULL)) AS fields,
          name, age
        FROM members""",
    "member_cells": """
        SELECT lpad(CAST(member_id AS VARCHAR), 20, '0') AS row_key, 'cf' AS family, 'name' AS qualifier, name AS value
        FROM members WHERE name IS NOT NULL
        UNION ALL
        SELECT lpad(CAST(member_id AS VARCHAR), 20, '0'), 'cf', 'age', CAST(age AS VARCHAR) FROM members WHERE age IS NOT NULL""",
}
