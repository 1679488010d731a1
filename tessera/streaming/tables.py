"""Tables that a stream changes bucket by bucket, one version per micro-batch."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from tessera.streaming.sinks import batch_folder


def subfolders(spark: SparkSession, path: str, column: str) -> list[str]:
    """Values of a partition column that have a folder under ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []
    return [n.removeprefix(f"{column}=") for n in names if n.startswith(f"{column}=")]


def last_batch(spark: SparkSession, path: str) -> int | None:
    """The latest batch that has a folder under ``path``."""
    return max(map(int, subfolders(spark, path, "batch_id")), default=None)


class BucketTable:
    """A keyed table whose buckets are replaced as a whole.

    A micro-batch reads the buckets that it touches as the batch before left
    them, and writes them anew to its own folder; untouched buckets stay where
    they are.  A list of each bucket's latest batch is written last and makes
    the version valid.  So a batch that is repeated after a failure starts from
    the same state and leaves the same table.  Choose buckets that few batches
    touch, such as days: a batch then costs as much as those days, not as the
    whole history.  Bucket names may hold letters, digits, ``-`` and ``_``.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, bucket: Column) -> None:
        self.spark, self.path, self.schema, self.bucket = spark, path, schema, bucket.cast("string")

    def versions(self, batch_id: int | None) -> dict[str, int]:
        """The batch that wrote each bucket last, as of one batch."""
        if batch_id is None or batch_id < 0:
            return {}
        rows = self.spark.read.schema("bucket string, version long").parquet(batch_folder(f"{self.path}/versions", batch_id))
        return {r.bucket: r.version for r in rows.collect()}

    def read(self, batch_id: int | None = None, buckets: set[str] | None = None) -> DataFrame:
        """The table as of one batch (by default the latest), or some of its buckets."""
        known = self.versions(last_batch(self.spark, f"{self.path}/versions") if batch_id is None else batch_id)
        paths = [f"{batch_folder(f'{self.path}/rows', v)}/bucket={b}" for b, v in sorted(known.items()) if buckets is None or b in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def merge(self, changes: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]) -> set[str]:
        """Replace the buckets that ``changes`` touch by ``combine(old rows and changes)``; returns these buckets."""
        changes = changes.persist()
        try:
            touched = {r[0] for r in changes.select(self.bucket).distinct().collect()}
            self.replace(combine(self.read(batch_id - 1, touched).unionByName(changes)), batch_id, touched)
        finally:
            changes.unpersist()
        return touched

    def replace(self, rows: DataFrame, batch_id: int, buckets: set[str]) -> None:
        """Write the whole content of some buckets; a bucket without rows becomes empty."""
        # rebalancing gives a bucket files of a good size, however many rows it has
        dealt = rows.withColumn("bucket", self.bucket).hint("rebalance", "bucket")
        folder = batch_folder(f"{self.path}/rows", batch_id)
        dealt.write.mode("overwrite").partitionBy("bucket").parquet(folder)
        known = {b: v for b, v in self.versions(batch_id - 1).items() if b not in buckets}
        known |= dict.fromkeys(subfolders(self.spark, folder, "bucket"), batch_id)
        listed = self.spark.createDataFrame(sorted(known.items()), "bucket string, version long")
        listed.coalesce(1).write.mode("overwrite").parquet(batch_folder(f"{self.path}/versions", batch_id))
