"""Event-time windows over records that arrive by the hour, with a watermark per hour."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.streaming.sinks import batch_folder, run_foreach_batch
from tessera.streaming.sources import RECORD_ID
from tessera.streaming.tables import last_batch

CLOCK = "hour long, before long, newest long"


def arrival_hour() -> Column:
    return F.unix_seconds(F.date_trunc("hour", "record_ts"))


def next_clock(clock: tuple | None, newest: dict[int, int | None], delay: int) -> tuple[tuple | None, dict[int, int | None]]:
    """The watermark of each hour of a batch, and the clock to go on with.

    A clock holds the hour that is running, the newest event time of all hours
    before it, and the newest so far within it.
    """
    before = None
    if clock:
        hour, before, own = clock
        newest = {hour: own} | {h: max((t for t in (n, own if h == hour else None) if t is not None), default=None) for h, n in newest.items()}
    marks = {}
    for hour in sorted(newest):
        marks[hour] = None if before is None else before - delay
        clock = hour, before, newest[hour]
        before = max((t for t in (before, newest[hour]) if t is not None), default=None)
    return clock, marks


def with_marks(slices: DataFrame, marks: dict[int, int | None]) -> DataFrame:
    """Slices with the watermark of their hour.

    The table of watermarks has one row for each hour, however many events
    there are, so it is sent to the slices, which stay where they lie.
    """
    return slices.join(F.broadcast(slices.sparkSession.createDataFrame(list(marks.items()), "hour long, mark long")), "hour")


def run_hourly_windows(stream: DataFrame, out: str, decode: Callable[[DataFrame], DataFrame],
                       usable: Callable[[DataFrame], DataFrame], key: str, value: str, size: int = 60, slide: int = 10, delay: int = 600) -> DataFrame:
    """Sums and counts of ``value`` per ``key`` and sliding window, without events that come too late.

    All records of one clock hour of ``record_ts`` have one watermark: the
    newest event time of all earlier hours, less ``delay`` seconds.  An event
    is not added to windows that ended by then.  A micro-batch may hold one
    hour, a part of it, or many, with the same result, as long as hours arrive
    in order; records of an hour that is over are left out.

    ``decode`` keeps every record with its identity and gives it ``event_ts``,
    ``key`` and ``value``; ``usable`` picks the events that count.  They are two
    steps so that each record is decoded once: its fields are kept between them.

    Windows, the clock and the identities of the running hour are stored per
    micro-batch.  Only windows that the watermark has not passed are read and
    written again, so what a batch carries on is bounded by the watermark, and
    a batch that is repeated after a failure replaces its own output.  How many
    events came late in each hour is stored under ``<out>/late``.
    """
    spark = stream.sparkSession
    sums = f"window_end long, {key} string, sum long, count long"

    def write(batch: DataFrame, batch_id: int) -> None:
        ago = lambda name, schema: spark.read.schema(schema).parquet(batch_folder(f"{out}/{name}", batch_id - 1))
        rows = decode(batch).select(*RECORD_ID, arrival_hour().alias("hour"), "event_ts", key, value).dropDuplicates(RECORD_ID)
        clock = tuple(ago("clock", CLOCK).first() or ()) if batch_id else None
        if clock:
            rows = rows.where(F.col("hour") >= clock[0]).join(ago("ids", "topic string, partition int, offset long"), RECORD_ID, "left_anti")
        rows = rows.persist()
        events = usable(rows).select("hour", F.unix_seconds("event_ts").alias("t"), key, value)
        slices = events.groupBy("hour", (F.col("t") - F.pmod("t", F.lit(slide))).alias("slice"), key).agg(
            F.sum(value).cast("long").alias("sum"), F.count("*").alias("count"), F.max("t").alias("newest")).persist()
        try:
            newest = dict.fromkeys(r[0] for r in rows.select("hour").distinct().collect())
            newest |= {r[0]: r[1] for r in slices.groupBy("hour").agg(F.max("newest")).collect()}
            started, (clock, marks) = clock, next_clock(clock, newest, delay)
            marked = with_marks(slices, marks)
            ends = F.explode(F.sequence(F.col("slice") + slide, F.col("slice") + size, F.lit(slide))).alias("window_end")
            added = marked.select(ends, key, "sum", "count", "mark").where(F.col("mark").isNull() | (F.col("window_end") > F.col("mark")))
            windows = added.drop("mark")
            if started:
                windows = windows.unionByName(ago("windows", f"{sums}, open boolean").where("open").drop("open"))
            windows = windows.groupBy("window_end", key).agg(F.sum("sum").alias("sum"), F.sum("count").alias("count"))
            passed = marks[clock[0]] if clock else None
            is_open = F.lit(True) if passed is None else F.col("window_end") > passed
            windows.withColumn("open", is_open).write.mode("overwrite").partitionBy("open").parquet(batch_folder(f"{out}/windows", batch_id))

            late = lambda end: F.coalesce(F.sum(F.when(F.col("slice") + end <= F.col("mark"), F.col("count"))), F.lit(0))
            marked.groupBy(F.timestamp_seconds("hour").alias("hour")).agg(
                F.sum("count").alias("events"), late(slide).alias("late_events"), late(size).alias("dropped_events"),
            ).write.mode("overwrite").parquet(batch_folder(f"{out}/late", batch_id))
            ids = rows.where(F.col("hour") == F.lit(clock[0] if clock else None)).select(*RECORD_ID)
            if started and started[0] == clock[0]:
                ids = ids.unionByName(ago("ids", "topic string, partition int, offset long"))
            ids.write.mode("overwrite").parquet(batch_folder(f"{out}/ids", batch_id))
            spark.createDataFrame([clock] if clock else [], CLOCK).coalesce(1).write.mode("overwrite").parquet(batch_folder(f"{out}/clock", batch_id))
        finally:
            slices.unpersist()
            rows.unpersist()

    run_foreach_batch(stream, write, f"{out}/checkpoint", output_mode="append")
    stored = spark.read.schema(f"{sums}, open boolean, batch_id long").parquet(f"{out}/windows")
    final = stored.where(~F.col("open") | (F.col("batch_id") == F.lit(last_batch(spark, f"{out}/clock"))))
    return final.select(F.timestamp_seconds(F.col("window_end") - size).alias("window_start"), F.timestamp_seconds("window_end").alias("window_end"), key, "sum", "count")


def late_drops(spark: SparkSession, out: str) -> DataFrame:
    """Per hour of arrival: all events, those too late for some window, and those too late for every one."""
    counts = ("events", "late_events", "dropped_events")
    return spark.read.parquet(f"{out}/late").groupBy("hour").agg(*(F.sum(c).alias(c) for c in counts))
