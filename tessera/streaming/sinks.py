"""Exactly-once sinks for streaming queries.

- ``append``: Spark's file sink; its commit log makes every micro-batch
  land once, even after a restart from the same checkpoint.
- ``upsert``: ``foreachBatch`` that writes each micro-batch into its own
  folder ``batch_id=N`` with overwrite.  A replayed batch rewrites the same
  folder, so the table is idempotent per batch id.  Readers take, per key,
  the row of the latest batch (``read_latest``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.session import settings

STATE_PROVIDER_CONF = "spark.sql.streaming.stateStore.providerClass"
DEFAULT_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGELOG_CONF = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"


NO_DATA_BATCHES_CONF = "spark.sql.streaming.noDataMicroBatches.enabled"
FALLOCATE_CONF = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"


def rocksdb_state(spark: SparkSession) -> dict[str, str]:
    """Settings that keep a query's state in RocksDB unless the session chose a provider.

    The default provider holds every key in executor heap; RocksDB keeps it
    off-heap and on local disk with checkpointed changes, so keys can outgrow
    memory.  Files grow as they fill, since a query has many small stores.
    """
    chosen = spark.conf.get(STATE_PROVIDER_CONF, None)
    if chosen not in (None, "", DEFAULT_STATE_PROVIDER):
        return {}
    return {STATE_PROVIDER_CONF: ROCKSDB_STATE_PROVIDER, CHANGELOG_CONF: "true", FALLOCATE_CONF: "false"}


def _start(writer, checkpoint: str, available_now: bool, processing_time: str | None, spark: SparkSession) -> StreamingQuery:
    """Start the query; it keeps the settings that hold at this moment.

    A one-shot run processes what is there and stops.  The extra batch without
    data that would only evict expired state is left to the next run.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    values = rocksdb_state(spark)
    if available_now:
        writer = writer.trigger(availableNow=True)
        values[NO_DATA_BATCHES_CONF] = "false"
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    with settings(spark, values):
        return writer.start()


def run_append(stream: DataFrame, path: str, checkpoint: str, available_now: bool = True,
               processing_time: str | None = None, partition_by: Sequence[str] = ()) -> StreamingQuery:
    """Append the stream to a Parquet table through the file sink."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    q = _start(writer, checkpoint, available_now, processing_time, stream.sparkSession)
    if available_now:
        q.awaitTermination()
    return q


def batch_folder(path: str, batch_id: int) -> str:
    return f"{path}/batch_id={batch_id}"


def run_foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                      output_mode: str = "update", available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Run ``fn(batch_df, batch_id)`` for every micro-batch."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(fn)
    q = _start(writer, checkpoint, available_now, processing_time, stream.sparkSession)
    if available_now:
        q.awaitTermination()
    return q


def run_upsert(stream: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
               available_now: bool = True, processing_time: str | None = None,
               transform: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Write each micro-batch's changed rows to ``path/batch_id=N`` (overwrite)."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = transform(batch) if transform is not None else batch
        rows.write.mode("overwrite").parquet(batch_folder(path, batch_id))

    return run_foreach_batch(stream, write, checkpoint, output_mode, available_now, processing_time)


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], order: Sequence[str] = ()) -> DataFrame:
    """The current content of an upsert table: per key, the row written by
    the latest batch (ties within a batch broken by ``order``, greatest wins)."""
    table = spark.read.parquet(path)
    values = [c for c in table.columns if c not in keys and c != "batch_id"]
    rank = F.struct(*[F.col(c) for c in order], F.col("batch_id"))
    best = F.max_by(F.struct(*[F.col(c) for c in values]), rank).alias("_v")
    return table.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])
