"""Documents in, intermediate tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_run_dir, read_table, settings, shared_root

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared folder and read it back.

    The copy survives lost executors, cuts the lineage, and lets several
    later steps read the result without computing it again.  The shuffle files
    of the write are of no further use and go as soon as it ends.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    with settings(spark, {SHUFFLE_CLEANUP: "true"}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def discard(df: DataFrame) -> None:
    """Delete the files of a table that ``stored`` made and nothing reads any more."""
    spark = df.sparkSession
    own = f"{shared_root(spark)}/tessera/".removeprefix("file:").lstrip("/")
    for folder in {name.rsplit("/", 1)[0] for name in df.inputFiles()}:
        if own in folder:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
