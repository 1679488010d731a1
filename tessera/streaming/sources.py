"""Streaming sources: stored tables and text folders read as streams, and
topic records with their identity de-duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_SCHEMA = "topic string, partition int, offset bigint, key string, value string, record_ts timestamp"
RECORD_ID = ["topic", "partition", "offset"]


def stream_parquet(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet folder as a stream (new files are new data).

    The path is given as a pattern that only it matches, since Spark streams a
    single file only by a pattern; one file and a growing folder read alike.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = path.rstrip("/")
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def stream_lines(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Text lines arriving in a folder as a stream of ``value`` rows.

    A replayable, parallel stand-in for a socket; ``format='socket'`` with
    host and port options reads a socket instead.
    """
    fmt = options.pop("format", "text")
    if fmt == "socket":
        return spark.readStream.format("socket").options(**options).load()
    return spark.readStream.options(**options).option("lineSep", "\n").text(path)


def stream_topic(spark: SparkSession, source: str, subscribe: str | None = None, subscribe_pattern: str | None = None,
                 kafka_servers: str | None = None, max_offsets_per_trigger: int | None = None,
                 starting_offsets: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records ``(topic, partition, offset, key, value, record_ts)``.

    With brokers this subscribes by name or pattern (keys and values decoded
    as strings, ``maxOffsetsPerTrigger`` capping each batch); without, it
    streams stored records of the same shape from ``source``.  A pattern must
    match the whole topic name.  Stored records have no offsets to start from:
    ``replay_from`` selects them by offset.
    """
    if kafka_servers:
        reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
        if subscribe_pattern:
            reader = reader.option("subscribePattern", subscribe_pattern)
        else:
            reader = reader.option("subscribe", subscribe)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
        if starting_offsets:
            reader = reader.option("startingOffsets", starting_offsets)
        raw = reader.load()
        return raw.select("topic", "partition", "offset", F.col("key").cast("string"), F.col("value").cast("string"),
                          F.col("timestamp").alias("record_ts"))
    if starting_offsets or max_offsets_per_trigger:
        raise ValueError("starting_offsets and max_offsets_per_trigger need brokers")
    records = stream_parquet(spark, source, TOPIC_SCHEMA, max_files_per_trigger)
    if subscribe_pattern:
        return records.where(F.col("topic").rlike(rf"\A(?:{subscribe_pattern})\z"))
    if subscribe:
        return records.where(F.col("topic").isin(subscribe.split(",")))
    return records


def dedup_records(records: DataFrame) -> DataFrame:
    """Stored records without redelivered copies of an identity (streams: ``run_records``)."""
    return records.dropDuplicates(RECORD_ID)
