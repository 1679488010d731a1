"""Catalog tables and views, SQL over registered DataFrames, and databases
reached through JDBC."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sql_over_views(spark: SparkSession, query: str, **tables: DataFrame) -> DataFrame:
    """Register each DataFrame as a temporary view under its keyword name
    and answer ``query`` over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query)


def create_and_insert(spark: SparkSession, database: str, table: str, columns: str, rows: DataFrame) -> DataFrame:
    """Create the database and table if absent, append ``rows`` (matched by
    name and cast to the table's types), and return the table."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{table}` ({columns}) USING parquet")
    target = spark.table(f"`{database}`.`{table}`")
    typed = rows.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in target.schema.fields])
    typed.write.insertInto(f"`{database}`.`{table}`")
    return spark.table(f"`{database}`.`{table}`")


def save_as_table(df: DataFrame, name: str, mode: str = "errorifexists") -> DataFrame:
    """Persist a DataFrame as a managed table and return the table."""
    df.write.mode(mode).saveAsTable(name)
    return df.sparkSession.table(name)


def list_catalog(spark: SparkSession, kind: str, name: str | None = None) -> DataFrame:
    """Databases, tables (of ``name`` or the current database), functions,
    or the columns of table ``name``, as rows."""
    if kind == "databases":
        return spark.sql("SHOW DATABASES")
    if kind == "tables":
        return spark.sql(f"SHOW TABLES IN `{name}`" if name else "SHOW TABLES")
    if kind == "functions":
        return spark.sql("SHOW FUNCTIONS")
    if kind == "columns":
        return spark.sql(f"DESCRIBE TABLE {name}")
    raise ValueError(f"unknown catalog listing {kind!r}")


def preview_table(spark: SparkSession, name: str, first: str, second: str, n: int = 5) -> DataFrame:
    """Any n rows of a catalog table as ``first - second`` lines (a null
    second part leaves ``first-``)."""
    t = spark.table(name).limit(n)
    return t.select(F.concat(F.col(first).cast("string"), F.lit("-"), F.coalesce(F.col(second).cast("string"), F.lit(""))).alias("line"))


def read_jdbc(
    spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
    partition_column: str | None = None, lower: int | None = None, upper: int | None = None, partitions: int = 8,
) -> DataFrame:
    """Scan a relational table; with a numeric partition column and bounds
    the scan runs as ``partitions`` parallel range queries."""
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "error", properties: Mapping[str, str] | None = None) -> None:
    """Write to a new relational table; ``mode='error'`` fails if it exists."""
    df.write.jdbc(url, table, mode=mode, properties=dict(properties or {}))
