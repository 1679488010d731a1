"""Enrichment from a source outside Spark, with one connection for each partition."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.udfs import ship_code_by_value


def write_sorted_file(dictionary: DataFrame, path: str, key: str, value: str) -> str:
    """Write a dictionary as one file sorted by its key; returns the file's path.

    For reference data that one task can write.  Null keys are left out.
    """
    rows = dictionary.where(F.col(key).isNotNull()).select(F.col(key).cast("string").alias("key"), F.col(value).cast("string").alias("value"))
    rows.coalesce(1).sortWithinPartitions("key").write.mode("overwrite").parquet(path)
    files = dictionary.sparkSession.read.parquet(path).inputFiles()
    return files[0]


class SortedFile:
    """A sorted dictionary file that stays open; only the row groups that keys fall into are read."""

    def __init__(self, path: str, held: int = 16) -> None:
        self.path, self.held = path, held
        self.groups: dict[int, pa.Table] = {}

    def __enter__(self) -> SortedFile:
        system, path = fs.FileSystem.from_uri(self.path) if ":/" in self.path else (fs.LocalFileSystem(), self.path)
        self.file = pq.ParquetFile(system.open_input_file(path))
        parts = [self.file.metadata.row_group(i) for i in range(self.file.num_row_groups)]
        self.first = [part.column(0).statistics.min for part in parts if part.num_rows]
        return self

    def __exit__(self, *error: object) -> None:
        self.file.close(force=True)

    def group(self, number: int) -> pa.Table:
        if number not in self.groups:
            if len(self.groups) >= self.held:
                self.groups.pop(next(iter(self.groups)))
            self.groups[number] = self.file.read_row_group(number)
        return self.groups[number]

    def look_up(self, keys: pa.Array) -> pa.Array:
        """The value of each key; null where the dictionary has none."""
        wanted = keys.unique().drop_null()
        places = [bisect_right(self.first, k) - 1 for k in wanted.to_pylist()]
        found = [pa.table({"key": pa.array([], pa.string()), "value": pa.array([], pa.string())})]
        for number in sorted(set(places) - {-1}):
            rows = self.group(number)
            found.append(rows.filter(pc.is_in(rows["key"], wanted)))
        table = pa.concat_tables(found).combine_chunks()
        values = table["value"].combine_chunks()
        return values.take(pc.index_in(keys, table["key"].combine_chunks(), skip_nulls=True))


def enrich_partitions(rows: DataFrame, connect: Callable[[], AbstractContextManager], key: str, out: str) -> DataFrame:
    """Add a column of looked-up text, with one connection for each partition.

    ``connect`` makes a context manager whose object has ``look_up(keys)`` for
    an Arrow array of text.  It is entered when a partition starts and left
    when the partition ends, fails or isn't wanted any more.  Rows pass through
    batch by batch; no partition is held in memory.
    """
    ship_code_by_value()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with connect() as source:
            for batch in batches:
                yield batch.append_column(pa.field(out, pa.string()), source.look_up(batch.column(key).cast(pa.string())))

    return rows.mapInArrow(run, rows.withColumn(out, F.lit(None).cast("string")).schema)
