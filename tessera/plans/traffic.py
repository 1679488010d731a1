"""Jobs over the raw camera feed ``camera_lines(file_name, line_no, line)``.

A data line has 14 or more comma-separated fields: 0 camera id, 2 plate,
4 event time ``yyyy-MM-dd_HH:mm:ss`` (UTC), 6 speed, 13 road id.  Cleaning
drops comments, short lines, unread plates and faulty speeds; every drop
has a named reason so the feed's quality can be reported and the dropped
lines quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.dates import parse_event_time, time_keys
from tessera.functions.json import encode_json
from tessera.functions.numbers import integer_text
from tessera.operators.topn import top_n_per_group
from tessera.session import new_run_dir, read_table, use_utc

MIN_FIELDS = 14
UNREAD_PLATE = "00000000"
FAULTY_SPEEDS = (255, 0)
REASONS = ("comment", "short", "unread_plate", "bad_speed", "kept")
# Accuracy of the approximate median: rank error at most events / accuracy.
MEDIAN_ACCURACY = 10_000


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def _speed(fields: Column) -> Column:
    return integer_text(F.get(fields, 6))


def with_reason(lines: DataFrame) -> DataFrame:
    """Add the parsed fields and ``reason``: the first cleaning rule a line
    fails, or 'kept'."""
    f = _fields(F.col("line"))
    speed = _speed(f)
    reason = (
        F.when(F.col("line").startswith(";"), "comment")
        .when(F.size(f) < MIN_FIELDS, "short")
        .when(F.get(f, 2) == UNREAD_PLATE, "unread_plate")
        .when(speed.isNull() | speed.isin(*FAULTY_SPEEDS), "bad_speed")
        .otherwise("kept")
    )
    return lines.select(
        "file_name", "line_no",
        F.get(f, 0).alias("camera_id"), F.get(f, 2).alias("car_id"), F.get(f, 4).alias("event_time"),
        speed.alias("speed"), F.get(f, 13).alias("road_id"), F.get(f, 6).alias("speed_text"),
        reason.alias("reason"),
    )


def clean_traffic(lines: DataFrame) -> DataFrame:
    """Five-field traffic events of the kept lines, keyed by file and line."""
    return with_reason(lines).where(F.col("reason") == "kept").select(
        "file_name", "line_no", "camera_id", "car_id", "event_time", "speed", "road_id")


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "camera_lines")


def traffic_feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the camera feed into traffic events."""
    return clean_traffic(_lines(spark, data_dir))


def publish_records(records: DataFrame, topic: str, destination: str, kafka_servers: str | None = None) -> None:
    """Publish ``(key, value, ...)`` rows to a topic, or to a record folder
    when no brokers are given (one Parquet record per row, topic column
    added).  Extra columns travel with the record folder only."""
    if kafka_servers:
        records.select("key", "value").write.format("kafka") \
            .option("kafka.bootstrap.servers", kafka_servers).option("topic", topic).save()
        return
    records.withColumn("topic", F.lit(topic)).write.mode("errorifexists").parquet(destination)


def traffic_feed_publish(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                         kafka_servers: str | None = None) -> DataFrame:
    """Encode each cleaned event as compact JSON (all values strings) and
    publish it once to 'road-events'; returns what the record folder holds."""
    out = (out_dir or new_run_dir(spark, "traffic_feed_publish")) + "/road-events"
    kept = with_reason(_lines(spark, data_dir)).where(F.col("reason") == "kept")
    value = encode_json({
        "camera_id": F.col("camera_id"), "car_id": F.col("car_id"), "event_time": F.col("event_time"),
        "speed": F.col("speed_text"), "road_id": F.col("road_id"),
    })
    records = kept.select("file_name", "line_no", F.lit(None).cast("string").alias("key"), value.alias("value"))
    publish_records(records, "road-events", out, kafka_servers)
    if kafka_servers:
        return records.select("file_name", "line_no", "value")
    return spark.read.parquet(out).select("file_name", "line_no", "value")


def traffic_time_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day (yyyyMMdd), minute (HHmm) and epoch milliseconds of each cleaned
    event's time; all null when the time does not parse."""
    use_utc(spark)
    ts = parse_event_time(F.col("event_time"))
    day, minute, ms = time_keys(ts)
    return clean_traffic(_lines(spark, data_dir)).select(
        "file_name", "line_no", day.alias("day"), minute.alias("minute"), ms.alias("epoch_ms"))


def approx_camera_speed_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact event count and approximate median speed per camera (a
    mergeable quantile sketch, so a hot camera is summarised per task)."""
    clean = clean_traffic(_lines(spark, data_dir))
    return clean.groupBy("camera_id").agg(
        F.count(F.lit(1)).alias("events"),
        F.percentile_approx("speed", 0.5, MEDIAN_ACCURACY).cast("int").alias("median_speed"),
    )


def hourly_slowest_roads(spark: SparkSession, data_dir: str, n: int = 3, min_events: int = 5) -> DataFrame:
    """Per hour, the n roads with the lowest mean speed among roads with at
    least ``min_events`` events; ties by road id."""
    use_utc(spark)
    clean = clean_traffic(_lines(spark, data_dir))
    ts = parse_event_time(F.col("event_time"))
    per_road = (
        clean.select(F.date_trunc("hour", ts).alias("hour"), "road_id", "speed")
        .where(F.col("hour").isNotNull())
        .groupBy("hour", "road_id")
        .agg(F.avg("speed").alias("avg_speed"), F.count(F.lit(1)).alias("events"))
        .where(F.col("events") >= min_events)
    )
    return top_n_per_group(per_road, ["hour"], [F.asc("avg_speed"), F.asc("road_id")], n)


def camera_feed_quality_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines per cleaning outcome, counted while the dropped lines are
    written to a quarantine table - one pass over the feed."""
    out = out_dir or new_run_dir(spark, "camera_feed_quality_report")
    obs = Observation("feed_quality")
    tagged = with_reason(_lines(spark, data_dir)).observe(
        obs, *[F.count_if(F.col("reason") == r).alias(r) for r in REASONS]
    )
    tagged.where(F.col("reason") != "kept").select("file_name", "line_no", "reason") \
        .write.mode("overwrite").parquet(f"{out}/quarantine")
    counts = obs.get
    rows = [(r, int(counts[r])) for r in REASONS if counts[r]]
    return spark.createDataFrame(rows, "reason string, lines bigint")


def camera_minute_features(spark: SparkSession, data_dir: str, lags: int = 2) -> DataFrame:
    """Per camera and UTC minute of event time: cars, speed total and mean
    speed, plus the car counts of the camera's previous ``lags`` minutes (0
    when the camera saw nothing then) - input rows for a road-status model.

    The window runs over per-minute aggregates, so a camera's partition
    holds one row per minute of its history whatever its traffic; each lag
    is a range frame of exactly k minutes back.
    """
    use_utc(spark)
    clean = clean_traffic(_lines(spark, data_dir))
    ts = parse_event_time(F.col("event_time"))
    per_minute = (
        clean.select("camera_id", F.date_trunc("minute", ts).alias("minute"), "speed")
        .where(F.col("minute").isNotNull())
        .groupBy("camera_id", "minute")
        .agg(F.count(F.lit(1)).alias("cars"), F.sum("speed").cast("bigint").alias("speed_total"))
        .withColumn("avg_speed", F.col("speed_total") / F.col("cars"))
        .withColumn("_s", F.unix_seconds("minute"))
    )
    by_time = Window.partitionBy("camera_id").orderBy("_s")
    lagged = [
        F.coalesce(F.sum("cars").over(by_time.rangeBetween(-60 * k, -60 * k)), F.lit(0)).cast("bigint").alias(f"cars_prev_{k}")
        for k in range(1, lags + 1)
    ]
    return per_minute.select("camera_id", "minute", "cars", "speed_total", "avg_speed", *lagged)


def road_speed_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usual speed of every road by hour of day: events, mean and approximate median."""
    use_utc(spark)
    hour = F.hour(parse_event_time(F.col("event_time")))
    clean = clean_traffic(_lines(spark, data_dir)).select("road_id", hour.alias("hour"), "speed").where("hour is not null")
    return clean.groupBy("road_id", "hour").agg(
        F.count("*").alias("events"), F.avg("speed").alias("mean_speed"), F.percentile_approx("speed", 0.5).alias("median_speed"))


def camera_relations(spark: SparkSession, data_dir: str, n: int = 5, minutes: int = 60) -> DataFrame:
    """The n cameras that cars most often reach next from each camera.

    A move is two sightings of a car in a row, at different cameras and at most
    ``minutes`` apart.  The previous sighting that counts lies in the same span
    of that length or in the one before, so each span is looked at with the one
    before it, and the history of a car never has to fit in one task.
    """
    use_utc(spark)
    clean = clean_traffic(_lines(spark, data_dir))
    second = F.unix_seconds(parse_event_time(F.col("event_time"))).alias("second")
    seen = clean.select("car_id", "camera_id", second).where("second is not null").distinct()
    own = F.floor(F.col("second") / (60 * minutes))
    spans = seen.select("*", own.alias("own"), F.explode(F.array(own, own + 1)).alias("span"))
    by_time = Window.partitionBy("car_id", "span").orderBy("second", "camera_id")
    steps = spans.select(
        F.lag("camera_id").over(by_time).alias("camera_id"), F.col("camera_id").alias("related_id"),
        (F.col("second") - F.lag("second").over(by_time)).alias("took"), (F.col("own") == F.col("span")).alias("counts"))
    moves = steps.where((F.col("took") <= 60 * minutes) & F.col("counts") & (F.col("camera_id") != F.col("related_id")))
    moves = moves.groupBy("camera_id", "related_id").agg(F.count("*").alias("moves"))
    return top_n_per_group(moves, ["camera_id"], [F.desc("moves"), F.asc("related_id")], n, "place").select(
        "camera_id", "related_id", "place", "moves")


CLEAN_SQL = r"""
WITH f AS (
  SELECT file_name, line_no, line, string_split(line, ',') AS a FROM camera_lines
), r AS (
  SELECT file_name, line_no, a,
    CASE WHEN regexp_matches(a[7], '^[+-]?[0-9]+$') THEN try_cast(a[7] AS INTEGER) END AS speed,
    CASE WHEN starts_with(line, ';') THEN 'comment'
         WHEN len(a) < 14 THEN 'short'
         WHEN a[3] = '00000000' THEN 'unread_plate'
         WHEN NOT coalesce(regexp_matches(a[7], '^[+-]?[0-9]+$'), false)
              OR try_cast(a[7] AS INTEGER) IS NULL OR try_cast(a[7] AS INTEGER) IN (255, 0) THEN 'bad_speed'
         ELSE 'kept' END AS reason
  FROM f
)
"""

TRAFFIC_SQL = {
    "traffic_feed_clean": CLEAN_SQL + """
        SELECT file_name, line_no, a[1] AS camera_id, a[3] AS car_id, a[5] AS event_time, speed, a[14] AS road_id
        FROM r WHERE reason = 'kept'""",
    "traffic_feed_publish": CLEAN_SQL + """
        SELECT file_name, line_no, to_json({'camera_id': a[1], 'car_id': a[3], 'event_time': a[5], 'speed': a[7], 'road_id': a[14]})::VARCHAR AS value
        FROM r WHERE reason = 'kept'""",
    "traffic_time_keys": CLEAN_SQL + """
        , t AS (SELECT file_name, line_no, try_strptime(a[5], '%Y-%m-%d_%H:%M:%S') AS ts FROM r WHERE reason = 'kept')
        SELECT file_name, line_no, strftime(ts, '%Y%m%d') AS day, strftime(ts, '%H%M') AS minute, epoch_ms(ts) AS epoch_ms FROM t""",
    "camera_feed_quality_report": CLEAN_SQL + "SELECT reason, count(*) AS lines FROM r GROUP BY reason",
    "hourly_slowest_roads": CLEAN_SQL + """
        , t AS (SELECT date_trunc('hour', try_strptime(a[5], '%Y-%m-%d_%H:%M:%S')) AS hour, a[14] AS road_id, speed
                FROM r WHERE reason = 'kept'),
        g AS (SELECT hour, road_id, avg(speed) AS avg_speed, count(*) AS events FROM t WHERE hour IS NOT NULL
              GROUP BY ALL HAVING count(*) >= 5)
        SELECT * FROM g QUALIFY row_number() OVER (PARTITION BY hour ORDER BY avg_speed, road_id) <= 3""",
}

TRAFFIC_SQL["camera_minute_features"] = CLEAN_SQL + """
    , m AS (SELECT a[1] AS camera_id, date_trunc('minute', try_strptime(a[5], '%Y-%m-%d_%H:%M:%S')) AS minute, speed
            FROM r WHERE reason = 'kept'),
    g AS (SELECT camera_id, minute, count(*) AS cars, CAST(sum(speed) AS BIGINT) AS speed_total
          FROM m WHERE minute IS NOT NULL GROUP BY ALL)
    SELECT g.camera_id, g.minute, g.cars, g.speed_total, g.speed_total / g.cars AS avg_speed,
           coalesce(p1.cars, 0) AS cars_prev_1, coalesce(p2.cars, 0) AS cars_prev_2
    FROM g LEFT JOIN g p1 ON p1.camera_id = g.camera_id AND p1.minute = g.minute - INTERVAL 1 MINUTE
           LEFT JOIN g p2 ON p2.camera_id = g.camera_id AND p2.minute = g.minute - INTERVAL 2 MINUTE"""

# without the median, which is approximate
ROAD_SPEED_PROFILE_SQL = CLEAN_SQL + """
    , t AS (SELECT a[14] AS road_id, hour(try_strptime(a[5], '%Y-%m-%d_%H:%M:%S')) AS hour, speed FROM r WHERE reason = 'kept')
    SELECT road_id, hour, count(*) AS events, avg(speed) AS mean_speed FROM t WHERE hour IS NOT NULL GROUP BY ALL"""

TRAFFIC_SQL["camera_relations"] = CLEAN_SQL + """
    , s AS (SELECT DISTINCT a[3] AS car_id, a[1] AS camera_id, try_strptime(a[5], '%Y-%m-%d_%H:%M:%S') AS ts
            FROM r WHERE reason = 'kept'),
    m AS (SELECT camera_id, lead(camera_id) OVER w AS related_id, lead(ts) OVER w - ts AS took
          FROM s WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY car_id ORDER BY ts, camera_id)),
    c AS (SELECT camera_id, related_id, count(*) AS moves FROM m
          WHERE related_id <> camera_id AND took <= INTERVAL 60 MINUTE GROUP BY ALL)
    SELECT camera_id, related_id, row_number() OVER (PARTITION BY camera_id ORDER BY moves DESC, related_id) AS place, moves
    FROM c QUALIFY place <= 5"""
