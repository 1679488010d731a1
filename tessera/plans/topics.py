"""Streaming jobs over consumed topic records ``topic_records(topic,
partition, offset, key, value, record_ts)``.

Two topics share the table: 'road-events' (JSON camera events, key null)
and 'item-actions' (key = item, value = action).  Every job reads the
records as a stream, checkpoints its progress, counts each record identity
once however late it comes (``run_records``), and returns what is stored.  Run
folders are fresh per run.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.windows import row_number_by_ranges
from tessera.session import new_run_dir, table_path, use_utc
from tessera.streaming import operators as O
from tessera.streaming import sinks
from tessera.streaming.hourly import late_drops, run_hourly_windows
from tessera.streaming.records import each_new, run_records, slice_sums, windows_of_slices
from tessera.streaming.sources import RECORD_ID, dedup_records, stream_topic
from tessera.streaming.subscriptions import Subscription, delivery_report
from tessera.streaming.tables import BucketTable

ROAD_EVENTS = "road-events"
ITEM_ACTIONS = "item-actions"


# Files taken per micro-batch when the records are stored as many files;
# None takes everything available in one batch.
MAX_FILES_PER_TRIGGER: int | None = None


def _records(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    use_utc(spark)
    return stream_topic(spark, table_path(data_dir, "topic_records"), subscribe=topic,
                        max_files_per_trigger=MAX_FILES_PER_TRIGGER)


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return _records(spark, data_dir, ITEM_ACTIONS).where(F.col("key").isNotNull())


def _run(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or new_run_dir(spark, name)


def _non_empty(col: str):
    return F.col(col).isNotNull() & (F.col(col) != "")


# ----------------------------------------------------------------- records


def topic_records_dedup(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each record identity exactly once, across restarts."""
    out = _run(spark, "topic_records_dedup", out_dir)
    return run_records(_records(spark, data_dir), out, lambda new, _: new)


def topic_offset_ranges(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The half-open offset range each micro-batch consumed per topic partition."""
    out = _run(spark, "topic_offset_ranges", out_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        O.offset_ranges(batch, batch_id).write.mode("overwrite").parquet(sinks.batch_folder(f"{out}/ranges", batch_id))

    sinks.run_foreach_batch(_records(spark, data_dir), write, f"{out}/checkpoint", output_mode="append")
    return spark.read.parquet(f"{out}/ranges").drop("batch_id")


def topic_subscription(spark: SparkSession, data_dir: str, pattern: str, since: Column, seek: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Subscribe to the topics that match a pattern, move some partitions, and report what is delivered.

    Partitions start at their first record from ``since`` on, those in ``seek``
    at their ``next_offset``.  With an ``out_dir`` that has a subscription,
    delivery resumes behind what was committed there.
    """
    use_utc(spark)
    place = Subscription(spark.read.parquet(table_path(data_dir, "topic_records")), _run(spark, "topic_subscription", out_dir), pattern)
    if place.version() < 0:
        place.start_at(since)
        place.seek(seek)
    return delivery_report(place.poll())


def topic_replay(spark: SparkSession, data_dir: str, offsets: DataFrame) -> DataFrame:
    """Stored records from per-partition start offsets (inclusive)."""
    records = spark.read.parquet(table_path(data_dir, "topic_records"))
    return O.replay_from(records, offsets)


# -------------------------------------------------------------- road events


def _usable(events: DataFrame, key: str) -> DataFrame:
    return events.where(_non_empty(key) & F.col("speed").isNotNull() & F.col("event_ts").isNotNull())


WINDOW_SCHEMA = "window_start timestamp, window_end timestamp, camera_id string, speed_total long, car_count long"
SNAPSHOT_SCHEMA = "key string, field string, value string"


def _run_camera_windows(spark: SparkSession, data_dir: str, out: str, follow: Callable[[DataFrame, int, set[str]], None] | None = None) -> DataFrame:
    """Keep a table of 60 s windows sliding by 10 s, by day; returns it.

    ``follow`` gets the windows of the days that a micro-batch changed.
    """
    table = BucketTable(spark, f"{out}/windows", WINDOW_SCHEMA, F.date_format("window_end", "yyyyMMdd"))

    def total(windows: DataFrame) -> DataFrame:
        return windows.groupBy("window_start", "window_end", "camera_id").agg(F.sum("speed_total").alias("speed_total"), F.sum("car_count").alias("car_count"))

    def store(new: DataFrame, batch_id: int) -> None:
        slices = slice_sums(_usable(O.decode_road_events(new), "camera_id"), "event_ts", "camera_id", 10, "speed")
        windows = windows_of_slices(slices, "camera_id", 60, 10)
        days = table.merge(windows.select("window_start", "window_end", "camera_id", F.col("sum").alias("speed_total"), F.col("count").alias("car_count")), batch_id, total)
        if follow:
            follow(table.read(batch_id, days), batch_id, days)

    each_new(_records(spark, data_dir, ROAD_EVENTS), out, store)
    return table.read()


def traffic_speed_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per camera: speed total and car count over 60 s windows sliding by
    10 s on event time, every decodable event counted however late.

    The windows are stored in a table that each micro-batch updates.  Those
    whose speeds add up to zero stay there, since a later batch may change
    them, but aren't returned.
    """
    windows = _run_camera_windows(spark, data_dir, _run(spark, "traffic_speed_windows", out_dir))
    return windows.where(F.col("speed_total") != 0)


def watermarked_camera_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                               watermark: str = "10 minutes") -> DataFrame:
    """The same windows with bounded state: finished windows are evicted,
    and events older than the watermark (``watermark`` behind the newest
    event time) are dropped.  Spark compares late events with the watermark
    of the previous micro-batch, so dropping starts from the third batch."""
    out = _run(spark, "watermarked_camera_windows", out_dir)
    # one watermark, on event time: it bounds both the de-duplication state
    # (copies share their event time) and the window state
    events = _usable(O.decode_road_events(_records(spark, data_dir, ROAD_EVENTS)), "camera_id")
    events = events.withWatermark("event_ts", watermark).dropDuplicatesWithinWatermark(RECORD_ID)
    windows = O.window_sums(events, "event_ts", "camera_id", "speed", "60 seconds", "10 seconds",
                            sum_name="speed_total", count_name="car_count")
    sinks.run_upsert(windows, f"{out}/windows", f"{out}/checkpoint")
    latest = sinks.read_latest(spark, f"{out}/windows", ["window_start", "camera_id"])
    return latest.where(F.col("speed_total") != 0).select(
        "window_start", "window_end", "camera_id", "speed_total", "car_count")


def minute_snapshot_rows(windows: DataFrame) -> DataFrame:
    """Snapshot entries of camera windows: key 'yyyyMMdd_camera', field
    'HHmm' of the window end, value 'speed_total_car_count'."""
    return windows.select(
        F.concat(F.date_format("window_end", "yyyyMMdd"), F.lit("_"), F.col("camera_id")).alias("key"),
        F.date_format("window_end", "HHmm").alias("field"),
        F.concat_ws("_", F.col("speed_total").cast("string"), F.col("car_count").cast("string")).alias("value"),
        "window_end",
    )


def traffic_minute_snapshot(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-minute, per-camera snapshot of windowed speed totals; of the
    windows ending in the same minute the latest one wins.

    The snapshot is a table of its own, keyed by day and camera.  Each
    micro-batch replaces the days whose windows it changed.
    """
    out = _run(spark, "traffic_minute_snapshot", out_dir)
    snapshot = BucketTable(spark, f"{out}/snapshot", SNAPSHOT_SCHEMA, F.substring("key", 1, 8))

    def update(windows: DataFrame, batch_id: int, days: set[str]) -> None:
        rows = minute_snapshot_rows(windows.where(F.col("speed_total") != 0))
        snapshot.replace(rows.groupBy("key", "field").agg(F.max_by("value", "window_end").alias("value")), batch_id, days)

    _run_camera_windows(spark, data_dir, out, update)
    return snapshot.read()


def hourly_camera_windows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Camera windows with bounded state over records that arrive hour by hour.

    Every clock hour of broker time has a watermark, ten minutes behind the
    newest event of the hours before; windows that ended by then take no more
    events.  Late drops are stored per hour (``late_drops``).
    """
    out = _run(spark, "hourly_camera_windows", out_dir)
    usable = lambda events: _usable(events, "camera_id")
    windows = run_hourly_windows(_records(spark, data_dir, ROAD_EVENTS), out, O.decode_road_events, usable, "camera_id", "speed")
    return windows.where(F.col("sum") != 0).select(
        "window_start", "window_end", "camera_id", F.col("sum").alias("speed_total"), F.col("count").alias("car_count"))


def hourly_late_drops(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How many road events of each arrival hour came too late for some or all of their windows."""
    out = _run(spark, "hourly_late_drops", out_dir)
    hourly_camera_windows(spark, data_dir, out)
    return late_drops(spark, out)


def road_sliding_speed_sum(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per road: sum of speeds over 6 s windows sliding by 2 s on event time."""
    out = _run(spark, "road_sliding_speed_sum", out_dir)
    slices = run_records(
        _records(spark, data_dir, ROAD_EVENTS), out,
        lambda new, _: slice_sums(_usable(O.decode_road_events(new), "road_id"), "event_ts", "road_id", 2, "speed"))
    return windows_of_slices(slices, "road_id", 6, 2).select("window_start", "window_end", "road_id", F.col("sum").alias("speed_sum"))


LATE_BUCKETS = ((60, "under_1m"), (600, "1m_10m"), (3600, "10m_1h"))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Road events per broker hour and lateness bucket (broker time minus
    event time), to choose a watermark."""
    use_utc(spark)
    records = dedup_records(spark.read.parquet(table_path(data_dir, "topic_records"))
                            .where(F.col("topic") == ROAD_EVENTS))
    events = O.decode_road_events(records).where(F.col("event_ts").isNotNull())
    lag = (F.unix_micros("record_ts") - F.unix_micros("event_ts")) / 1_000_000
    bucket = F.when(lag < LATE_BUCKETS[0][0], LATE_BUCKETS[0][1])
    for limit, name in LATE_BUCKETS[1:]:
        bucket = bucket.when(lag < limit, name)
    bucket = bucket.otherwise("over_1h")
    return events.groupBy(F.date_trunc("hour", "record_ts").alias("hour"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("events"))


# ------------------------------------------------------------- item actions


def item_daily_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored item-action records per UTC day of broker time, item and
    action, each record identity counted once."""
    use_utc(spark)
    records = dedup_records(spark.read.parquet(table_path(data_dir, "topic_records"))
                            .where((F.col("topic") == ITEM_ACTIONS) & F.col("key").isNotNull()))
    day = F.to_date(F.date_trunc("day", "record_ts")).alias("day")
    return records.groupBy(day, "key", F.col("value").alias("action")).agg(F.count(F.lit(1)).alias("records"))


def _item_window_counts(spark: SparkSession, data_dir: str, name: str, size: int, slide: int,
                        out_dir: str | None) -> DataFrame:
    slices = run_records(_items(spark, data_dir), _run(spark, name, out_dir),
                         lambda new, _: slice_sums(new, "record_ts", "key", slide))
    return windows_of_slices(slices, "key", size, slide)


def item_batch_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item actions per item within each one-second interval of broker time."""
    return _item_window_counts(spark, data_dir, "item_batch_counts", 1, 1, out_dir)


def item_tumbling_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item actions per item in non-overlapping five-second windows."""
    return _item_window_counts(spark, data_dir, "item_tumbling_counts", 5, 5, out_dir)


def item_sliding_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Item actions per item in five-second windows sliding by one second."""
    return _item_window_counts(spark, data_dir, "item_sliding_counts", 5, 1, out_dir)


def item_window_partials(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each one-second per-item count placed in every five-second sliding
    window that covers it, parts kept apart."""
    per_second = item_batch_counts(spark, data_dir, out_dir)
    return O.window_partials(per_second, "key", size_seconds=5, slide_seconds=1)


def item_window_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every item-action record tagged with each 3 s window (sliding by 2 s) holding it."""
    out = _run(spark, "item_window_rows", out_dir)
    return run_records(_items(spark, data_dir), out, lambda new, _: O.window_rows(
        new, "record_ts", "3 seconds", "2 seconds", ["partition", "offset", "key", "value"]))


def item_running_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cumulative actions per item since the stream began."""
    out = _run(spark, "item_running_counts", out_dir)
    counts = run_records(_items(spark, data_dir), out, lambda new, _: new.groupBy("key").agg(F.count(F.lit(1)).alias("count")))
    return counts.groupBy("key").agg(F.sum("count").alias("count"))


def item_running_count_per_event(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every item-action record, its item's running count up to and
    including it, ordered by broker time, partition and offset."""
    out = _run(spark, "item_running_count_per_event", out_dir)
    stored = run_records(_items(spark, data_dir), out, lambda new, _: new.select("partition", "offset", "key", "record_ts"))
    # numbered on read: a record that comes late still gets its place in time
    order = [F.asc("record_ts"), F.asc("partition"), F.asc("offset")]
    return row_number_by_ranges(stored, ["key"], order, "n").select(
        "partition", "offset", "key", F.col("n").cast("bigint").alias("running_count"))


def item_dynamic_filter(spark: SparkSession, data_dir: str, rules: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Item-action records whose item is allowed at their broker time by an
    allow-list that changes over time ``rules(key, valid_from, valid_until)``."""
    out = _run(spark, "item_dynamic_filter", out_dir)
    return run_records(_items(spark, data_dir), out, lambda new, _: O.allowed_by_rules(new, rules, "key", "record_ts").select(
        "partition", "offset", "key", "value", "record_ts"))


def item_concat_per_batch(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each item's action values concatenated (no separator) per micro-batch and range of offsets."""
    out = _run(spark, "item_concat_per_batch", out_dir)
    return run_records(_items(spark, data_dir), out, O.concat_values)


# ---------------------------------------------------------------- SQL results

ROAD_EVENTS_SQL = r"""
WITH r AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'road-events'),
e AS (
  SELECT topic, partition, "offset", record_ts,
         CASE WHEN json_type(value, '$.camera_id') = 'VARCHAR' THEN json_extract_string(value, '$.camera_id') END AS camera_id,
         json_extract_string(value, '$.road_id') AS road_id,
         CASE WHEN regexp_matches(json_extract_string(value, '$.speed'), '^[+-]?[0-9]+$')
              THEN try_cast(json_extract_string(value, '$.speed') AS INTEGER) END AS speed,
         try_strptime(json_extract_string(value, '$.event_time'), '%Y-%m-%d_%H:%M:%S') AS event_ts
  FROM r WHERE json_valid(value)
)
"""

ITEMS_SQL = """
WITH items AS (SELECT DISTINCT * FROM topic_records WHERE topic = 'item-actions' AND key IS NOT NULL)
"""


# usable camera events (u) by hour of arrival, and each hour's watermark (m)
HOUR_MARKS_SQL = """
, u AS (SELECT floor(epoch(record_ts) / 3600) AS h, event_ts, camera_id, speed FROM e
        WHERE camera_id IS NOT NULL AND camera_id <> '' AND speed IS NOT NULL AND event_ts IS NOT NULL),
n AS (SELECT h, max(epoch(event_ts)) AS newest FROM u GROUP BY h),
m AS (SELECT h, max(newest) OVER (ORDER BY h ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600 AS mark FROM n)
"""


def _sliding_sql(ts: str, size: int, slide: int) -> str:
    """Window starts covering ``ts`` when ``size`` is a multiple of ``slide``."""
    last = f"floor(epoch({ts}) / {slide}) * {slide}"
    return f"unnest(generate_series(CAST({last} AS BIGINT) - {size - slide}, CAST({last} AS BIGINT), {slide}))"


TOPIC_SQL = {
    "topic_records_dedup": """
        SELECT DISTINCT topic, partition, "offset", key, value, make_timestamp(epoch_us(record_ts)) AS record_ts
        FROM topic_records""",
    "traffic_speed_windows": ROAD_EVENTS_SQL + f"""
        , w AS (SELECT {_sliding_sql('event_ts', 60, 10)} AS ws, camera_id, speed FROM e
                WHERE camera_id IS NOT NULL AND camera_id <> '' AND speed IS NOT NULL AND event_ts IS NOT NULL)
        SELECT make_timestamp(CAST((ws) * 1000000 AS BIGINT)) AS window_start, make_timestamp(CAST((ws + 60) * 1000000 AS BIGINT)) AS window_end, camera_id,
               CAST(sum(speed) AS BIGINT) AS speed_total, count(*) AS car_count
        FROM w GROUP BY ALL HAVING sum(speed) <> 0""",
    "traffic_minute_snapshot": ROAD_EVENTS_SQL + f"""
        , w AS (SELECT {_sliding_sql('event_ts', 60, 10)} AS ws, camera_id, speed FROM e
                WHERE camera_id IS NOT NULL AND camera_id <> '' AND speed IS NOT NULL AND event_ts IS NOT NULL),
        g AS (SELECT make_timestamp(CAST((ws + 60) * 1000000 AS BIGINT)) AS we, camera_id, sum(speed) AS t, count(*) AS c FROM w GROUP BY ALL HAVING sum(speed) <> 0)
        SELECT strftime(we, '%Y%m%d') || '_' || camera_id AS key, strftime(we, '%H%M') AS field,
               arg_max(CAST(t AS VARCHAR) || '_' || CAST(c AS VARCHAR), we) AS value
        FROM g GROUP BY 1, 2""",
    "hourly_camera_windows": ROAD_EVENTS_SQL + HOUR_MARKS_SQL + f"""
        , w AS (SELECT {_sliding_sql('event_ts', 60, 10)} AS ws, camera_id, speed, mark FROM u JOIN m USING (h))
        SELECT make_timestamp(CAST(ws * 1000000 AS BIGINT)) AS window_start, make_timestamp(CAST((ws + 60) * 1000000 AS BIGINT)) AS window_end, camera_id,
               CAST(sum(speed) AS BIGINT) AS speed_total, count(*) AS car_count
        FROM w WHERE mark IS NULL OR ws + 60 > mark GROUP BY ALL HAVING sum(speed) <> 0""",
    "hourly_late_drops": ROAD_EVENTS_SQL + HOUR_MARKS_SQL + """
        SELECT make_timestamp(CAST(h * 3600 * 1000000 AS BIGINT)) AS hour, count(*) AS events,
               count(*) FILTER (floor(epoch(event_ts) / 10) * 10 + 10 <= mark) AS late_events,
               count(*) FILTER (floor(epoch(event_ts) / 10) * 10 + 60 <= mark) AS dropped_events
        FROM u JOIN m USING (h) GROUP BY h""",
    "road_sliding_speed_sum": ROAD_EVENTS_SQL + f"""
        , w AS (SELECT {_sliding_sql('event_ts', 6, 2)} AS ws, road_id, speed FROM e
                WHERE road_id IS NOT NULL AND road_id <> '' AND speed IS NOT NULL AND event_ts IS NOT NULL)
        SELECT make_timestamp(CAST((ws) * 1000000 AS BIGINT)) AS window_start, make_timestamp(CAST((ws + 6) * 1000000 AS BIGINT)) AS window_end, road_id,
               CAST(sum(speed) AS BIGINT) AS speed_sum
        FROM w GROUP BY ALL""",
    "late_event_report": ROAD_EVENTS_SQL + """
        , l AS (SELECT make_timestamp(CAST(floor(epoch(record_ts) / 3600) * 3600 * 1000000 AS BIGINT)) AS hour, epoch(record_ts) - epoch(event_ts) AS lag FROM e WHERE event_ts IS NOT NULL)
        SELECT hour, CASE WHEN lag < 60 THEN 'under_1m' WHEN lag < 600 THEN '1m_10m' WHEN lag < 3600 THEN '10m_1h' ELSE 'over_1h' END AS bucket,
               count(*) AS events FROM l GROUP BY ALL""",
    "item_batch_counts": ITEMS_SQL + """
        SELECT make_timestamp(CAST(floor(epoch(record_ts)) * 1000000 AS BIGINT)) AS window_start,
               make_timestamp(CAST((floor(epoch(record_ts)) + 1) * 1000000 AS BIGINT)) AS window_end,
               key, count(*) AS count FROM items GROUP BY ALL""",
    "item_tumbling_counts": ITEMS_SQL + """
        SELECT make_timestamp(CAST(floor(epoch(record_ts) / 5) * 5 * 1000000 AS BIGINT)) AS window_start,
               make_timestamp(CAST((floor(epoch(record_ts) / 5) * 5 + 5) * 1000000 AS BIGINT)) AS window_end,
               key, count(*) AS count FROM items GROUP BY ALL""",
    "item_sliding_counts": ITEMS_SQL + f"""
        , w AS (SELECT {_sliding_sql('record_ts', 5, 1)} AS ws, key FROM items)
        SELECT make_timestamp(CAST((ws) * 1000000 AS BIGINT)) AS window_start, make_timestamp(CAST((ws + 5) * 1000000 AS BIGINT)) AS window_end, key, count(*) AS count FROM w GROUP BY ALL""",
    "item_window_partials": ITEMS_SQL + """
        , s AS (SELECT CAST(floor(epoch(record_ts)) AS BIGINT) AS ps, key, count(*) AS count FROM items GROUP BY ALL),
        w AS (SELECT unnest(generate_series(ps - 4, ps)) AS ws, key, ps, count FROM s)
        SELECT make_timestamp(CAST((ws) * 1000000 AS BIGINT)) AS window_start, make_timestamp(CAST((ws + 5) * 1000000 AS BIGINT)) AS window_end, key, make_timestamp(CAST((ps) * 1000000 AS BIGINT)) AS part_start, count FROM w""",
    "item_window_rows": ITEMS_SQL + f"""
        , w AS (SELECT unnest(generate_series(CAST(floor(epoch(record_ts) / 2) * 2 AS BIGINT) - 2,
                                              CAST(floor(epoch(record_ts) / 2) * 2 AS BIGINT), 2)) AS ws,
                       epoch(record_ts) AS t, partition, "offset", key, value FROM items)
        SELECT make_timestamp(CAST((ws) * 1000000 AS BIGINT)) AS window_start, make_timestamp(CAST((ws + 3) * 1000000 AS BIGINT)) AS window_end, partition, "offset", key, value
        FROM w WHERE ws + 3 > t""",
    "item_running_counts": ITEMS_SQL + "SELECT key, count(*) AS count FROM items GROUP BY key",
    "item_daily_actions": ITEMS_SQL + """
        SELECT CAST(make_timestamp(CAST(floor(epoch(record_ts) / 86400) * 86400 * 1000000 AS BIGINT)) AS DATE) AS day, key, value AS action, count(*) AS records
        FROM items GROUP BY ALL""",
    "item_running_count_per_event": ITEMS_SQL + """
        SELECT partition, "offset", key,
               row_number() OVER (PARTITION BY key ORDER BY record_ts, partition, "offset") AS running_count FROM items""",
}
