"""Reading a stored record log like a consumer: subscribe by pattern, seek, poll, resume."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.streaming.sinks import batch_folder
from tessera.streaming.sources import RECORD_ID, TOPIC_SCHEMA
from tessera.streaming.tables import last_batch

POSITIONS = "topic string, partition int, next_offset long"


def whole_name(pattern: str) -> Column:
    """Topics whose whole name matches a regular expression."""
    return F.col("topic").rlike(rf"\A(?:{pattern})\z")


class Subscription:
    """A consumer's place in the partitions of all topics that match a pattern.

    ``log`` holds the records ``(topic, partition, offset, key, value,
    record_ts)``; a partition's offsets rise with time.  Delivered records and
    committed offsets are stored under ``path``, one folder per version.  A
    version counts once its offsets are written, which happens last: after a
    failure the next poll delivers the same records into the same folder.  A
    subscription opened on a path that holds one already resumes there.
    """

    def __init__(self, log: DataFrame, path: str, pattern: str) -> None:
        self.spark, self.path = log.sparkSession, path
        self.log = log.where(whole_name(pattern))

    def version(self) -> int:
        latest = last_batch(self.spark, f"{self.path}/offsets")
        return -1 if latest is None else latest

    def positions(self) -> DataFrame:
        """The next offset to deliver of every partition that has one."""
        version = self.version()
        if version < 0:
            return self.spark.createDataFrame([], POSITIONS)
        return self.spark.read.schema(POSITIONS).parquet(batch_folder(f"{self.path}/offsets", version))

    def commit(self, positions: DataFrame) -> None:
        """Store new positions; partitions that aren't listed keep theirs."""
        now = self.positions().withColumnRenamed("next_offset", "_now")
        merged = now.join(positions.select("topic", "partition", "next_offset"), ["topic", "partition"], "full").select(
            "topic", "partition", F.coalesce("next_offset", "_now").alias("next_offset"))
        merged.coalesce(1).write.mode("overwrite").parquet(batch_folder(f"{self.path}/offsets", self.version() + 1))

    def start_at(self, time: Column) -> None:
        """Place partitions without a position at their first record from a time on, or behind their last.

        Partitions that first appear later are read from their beginning.
        """
        later = F.min(F.when(F.col("record_ts") >= time, F.col("offset")))
        starts = self.log.groupBy("topic", "partition").agg(F.coalesce(later, F.max("offset") + 1).alias("next_offset"))
        self.commit(starts.join(self.positions(), ["topic", "partition"], "left_anti"))

    def seek(self, offsets: DataFrame) -> None:
        """Move matched partitions to given offsets ``(topic, partition, next_offset)``."""
        known = self.log.select("topic", "partition").distinct()
        self.commit(offsets.join(known, ["topic", "partition"], "left_semi"))

    def poll(self) -> DataFrame:
        """Deliver each record from the positions on once, store it, and commit."""
        places = self.positions().withColumnRenamed("next_offset", "_next")
        ahead = self.log.join(places, ["topic", "partition"], "left").where(F.col("offset") >= F.coalesce("_next", F.lit(0)))
        folder = batch_folder(f"{self.path}/delivered", self.version() + 1)
        ahead.drop("_next").dropDuplicates(RECORD_ID).write.mode("overwrite").parquet(folder)
        delivered = self.spark.read.schema(TOPIC_SCHEMA).parquet(folder)
        self.commit(delivered.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset")))
        return delivered

    def starting_offsets(self) -> str:
        """The positions in the form that Spark's broker source takes as ``startingOffsets``."""
        out: dict[str, dict[str, int]] = {}
        for row in self.positions().collect():
            out.setdefault(row.topic, {})[str(row.partition)] = row.next_offset
        return json.dumps(out)


def delivery_report(delivered: DataFrame) -> DataFrame:
    """Per partition: first offset delivered, next one to deliver, and records."""
    return delivered.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"), (F.max("offset") + 1).alias("next_offset"), F.count(F.lit(1)).alias("records"))
