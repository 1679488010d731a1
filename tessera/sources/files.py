"""File sources and sinks: lines, delimited text, JSON, Parquet, ORC, LIBSVM.

Everything is a thin, declarative use of Spark's own readers and writers so
that scans stay parallel and predicates and column lists reach the files.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.session import table_path


def table_source(data_dir: str, name: str) -> str:
    return table_path(data_dir, name)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per ``\\n``-terminated line of a file or folder: column ``value``."""
    return spark.read.option("lineSep", "\n").text(path)


def write_lines(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a single string column as ``\\n``-separated text lines."""
    df.write.mode(mode).option("lineSep", "\n").text(path)


def write_kv_text(df: DataFrame, path: str, key: str, value: str, mode: str = "overwrite") -> None:
    """``key<TAB>value`` lines, replacing earlier output (a null value prints empty)."""
    line = F.concat(F.col(key).cast("string"), F.lit("\t"), F.coalesce(F.col(value).cast("string"), F.lit("")))
    write_lines(df.select(line.alias("value")), path, mode)


def read_kv_text(spark: SparkSession, path: str, key: str = "key", value: str = "value") -> DataFrame:
    """Read ``key<TAB>value`` lines back; the key may itself hold tabs, the
    value is the text after the last tab."""
    lines = read_lines(spark, path)
    parts = F.regexp_extract(F.col("value"), r"(?s)^(.*)\t([^\t]*)$", 1), F.regexp_extract(F.col("value"), r"(?s)^(.*)\t([^\t]*)$", 2)
    return lines.select(parts[0].alias(key), parts[1].alias(value))


def read_delimited(spark: SparkSession, path: str, sep: str, schema: StructType | str) -> DataFrame:
    """Split lines into typed columns at ``sep``; no quoting, as in plain logs."""
    return spark.read.schema(schema).option("sep", sep).option("quote", "").option("mode", "PERMISSIVE").csv(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON lines; with no schema the fields are inferred (missing ones null)."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """JSON lines; null fields are left out of each object."""
    df.write.mode(mode).json(path)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, mode: str = "append") -> None:
    """Parquet write; the default ``append`` adds files, so two writes double rows."""
    df.write.mode(mode).parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write a result once as Parquet and continue from the stored copy.

    Cuts lineage so that later writes and the caller's read do not recompute
    the plan, and survives lost executors (unlike caching).
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def convert_format(
    spark: SparkSession,
    src: str,
    src_format: str,
    dst: str,
    dst_format: str,
    read_options: Mapping[str, str] | None = None,
    write_options: Mapping[str, str] | None = None,
    sep: str = "\t",
) -> None:
    """Read ``src`` in one format and write it to ``dst`` in another.

    ``dst_format='text'`` joins all columns with ``sep`` (nulls print empty).
    """
    df = spark.read.format(src_format).options(**(read_options or {})).load(src)
    if dst_format == "text":
        line = F.concat_ws(sep, *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
        write_lines(df.select(line.alias("value")), dst)
        return
    df.write.mode("overwrite").format(dst_format).options(**(write_options or {})).save(dst)


def read_libsvm(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """Sparse labelled vectors ``label i:v ...`` (1-based in the file) as
    ``(label double, features vector)``; giving ``num_features`` skips a pass."""
    return spark.read.format("libsvm").option("numFeatures", str(num_features)).load(path)


def write_libsvm(df: DataFrame, path: str, label: str = "label", features: str = "features") -> None:
    """Write ``(label double, features vector)`` rows as LIBSVM text."""
    df.select(F.col(label).cast("double").alias("label"), F.col(features).alias("features")) \
        .write.mode("overwrite").format("libsvm").save(path)


def read_labeled_csv(spark: SparkSession, path: str, num_fields: int) -> DataFrame:
    """Headerless numeric CSV whose last field is the label:
    ``(features vector, label double)``.  Lines with a field that is not a
    finite number are skipped."""
    from pyspark.ml.feature import VectorAssembler

    names = [f"f{i}" for i in range(num_fields - 1)] + ["label"]
    schema = ", ".join(f"{n} double" for n in names)
    raw = spark.read.schema(schema).csv(path)
    for name in names:
        raw = raw.where(F.abs(name) < float("inf"))  # neither null nor NaN passes
    return VectorAssembler(inputCols=names[:-1], outputCol="features").transform(raw).select("features", "label")


def compact_partitions(df: DataFrame, n: int) -> DataFrame:
    """Merge into at most n partitions without a shuffle; tag each row with
    its partition number."""
    return df.coalesce(n).withColumn("partition_id", F.spark_partition_id())


def from_rows(spark: SparkSession, rows: Sequence, schema: StructType | str) -> DataFrame:
    """A small literal table (lookup inputs, parameters)."""
    return spark.createDataFrame(list(rows), schema)
