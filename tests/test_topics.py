import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import topics as T
from tests.compare import assert_same, duck

JOBS = {
    "topic_records_dedup": T.topic_records_dedup,
    "traffic_speed_windows": T.traffic_speed_windows,
    "traffic_minute_snapshot": T.traffic_minute_snapshot,
    "hourly_camera_windows": T.hourly_camera_windows,
    "hourly_late_drops": T.hourly_late_drops,
    "road_sliding_speed_sum": T.road_sliding_speed_sum,
    "late_event_report": T.late_event_report,
    "item_batch_counts": T.item_batch_counts,
    "item_tumbling_counts": T.item_tumbling_counts,
    "item_sliding_counts": T.item_sliding_counts,
    "item_window_partials": T.item_window_partials,
    "item_window_rows": T.item_window_rows,
    "item_running_counts": T.item_running_counts,
    "item_running_count_per_event": T.item_running_count_per_event,
    "item_daily_actions": T.item_daily_actions,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_topic_job_matches_sql(spark, data_dir, name):
    assert_same(JOBS[name](spark, data_dir), duck(data_dir), T.TOPIC_SQL[name])


def test_restart_adds_nothing(spark, data_dir, out_dir):
    first = T.topic_records_dedup(spark, data_dir, out_dir).count()
    # a second run on the same checkpoint finds no new data
    second = T.topic_records_dedup(spark, data_dir, out_dir).count()
    assert first == second
    a = T.item_running_counts(spark, data_dir, out_dir + "-counts").collect()
    b = T.item_running_counts(spark, data_dir, out_dir + "-counts").collect()
    assert sorted(a) == sorted(b)


def test_offset_ranges_and_concat(spark, data_dir):
    ranges = T.topic_offset_ranges(spark, data_dir).collect()
    con = duck(data_dir)
    want = {(t, p): (lo, hi + 1) for t, p, lo, hi in con.execute(
        'SELECT topic, partition, min("offset"), max("offset") FROM topic_records GROUP BY ALL').fetchall()}
    got = {}
    for r in ranges:
        lo, hi = got.get((r.topic, r.partition), (r.from_offset, r.until_offset))
        got[(r.topic, r.partition)] = (min(lo, r.from_offset), max(hi, r.until_offset))
    assert got == want
    joined = T.item_concat_per_batch(spark, data_dir).collect()
    total = sum(len(r.joined) for r in joined)
    want_len = con.execute("""SELECT sum(length(value)) FROM (SELECT DISTINCT * FROM topic_records
        WHERE topic = 'item-actions' AND key IS NOT NULL)""").fetchall()[0][0]
    assert total == want_len


def test_watermarked_windows_are_a_subset(spark, data_dir):
    # one micro-batch: nothing is late yet, so the bounded job equals the exact one
    full = sorted(tuple(r) for r in T.traffic_speed_windows(spark, data_dir).collect())
    bounded = sorted(tuple(r) for r in T.watermarked_camera_windows(spark, data_dir).collect())
    assert bounded == full


ORDER_FREE = [name for name in sorted(JOBS) if name not in ("late_event_report", "item_daily_actions") and not name.startswith("hourly")]


@pytest.fixture()
def scattered_records(spark, data_root, tmp_path):
    """topic_records of sf0.01 as one file per partition, newest partition first, with some records
    delivered again in the last file: a stream that takes one file per batch sees old records late."""
    src = f"{data_root}/sf0.01"
    records = spark.read.parquet(f"{src}/topic_records.parquet")
    folder = tmp_path / "estate" / "topic_records.parquet"
    folder.mkdir(parents=True)
    keys = sorted((tuple(r) for r in records.select("topic", "partition").distinct().collect()), reverse=True)
    parts = [records.where((F.col("topic") == t) & (F.col("partition") == p)) for t, p in keys]
    parts.append(records.where("offset % 10 = 0"))
    for i, part in enumerate(parts):
        part.coalesce(1).write.parquet(str(tmp_path / f"part{i}"))
        target = folder / f"part-{i}.parquet"
        os.replace(next((tmp_path / f"part{i}").glob("*.parquet")), target)
        os.utime(target, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    return str(tmp_path / "estate"), src


@pytest.mark.parametrize("name", ORDER_FREE)
def test_late_batches_lose_nothing(spark, scattered_records, monkeypatch, name):
    data_dir, src = scattered_records
    monkeypatch.setattr(T, "MAX_FILES_PER_TRIGGER", 1)
    assert_same(JOBS[name](spark, data_dir), duck(src), T.TOPIC_SQL[name])


def test_concat_has_every_record_once(spark, scattered_records, monkeypatch):
    data_dir, src = scattered_records
    monkeypatch.setattr(T, "MAX_FILES_PER_TRIGGER", 1)
    got = T.item_concat_per_batch(spark, data_dir).groupBy("key").agg(F.sum(F.length("joined")).alias("n"))
    want = duck(src).execute("""SELECT key, sum(length(value)) FROM (SELECT DISTINCT * FROM topic_records
        WHERE topic = 'item-actions' AND key IS NOT NULL) GROUP BY key""").fetchall()
    assert sorted(tuple(r) for r in got.collect()) == sorted((k, int(n)) for k, n in want)


def test_totals_that_return_to_zero_leave_the_snapshot(spark, tmp_path, monkeypatch):
    # made-up events of one camera: the second file takes back the speed of the first
    monkeypatch.setattr(T, "MAX_FILES_PER_TRIGGER", 1)
    folder = tmp_path / "estate" / "topic_records.parquet"
    folder.mkdir(parents=True)
    for i, speed in enumerate((40, -40)):
        value = f'{{"camera_id": "7", "car_id": "c", "event_time": "2024-03-04_10:00:05", "speed": "{speed}", "road_id": "R"}}'
        rows = spark.createDataFrame([("road-events", 0, i, None, value)], "topic string, partition int, offset bigint, key string, value string")
        rows.withColumn("record_ts", F.lit("2024-03-04 10:00:06").cast("timestamp")).coalesce(1).write.parquet(str(tmp_path / f"p{i}"))
        os.replace(next((tmp_path / f"p{i}").glob("*.parquet")), folder / f"part-{i}.parquet")
        os.utime(folder / f"part-{i}.parquet", (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    assert T.traffic_minute_snapshot(spark, str(tmp_path / "estate")).count() == 0


def test_watermark_drops_events_arriving_after_it(spark, data_root, tmp_path, monkeypatch):
    import duckdb

    src = f"{data_root}/sf0.01"
    records = spark.read.parquet(f"{src}/topic_records.parquet")
    event_ts = "to_timestamp(get_json_object(value, '$.event_time'), 'yyyy-MM-dd_HH:mm:ss')"
    lo, hi = records.selectExpr(f"min(unix_seconds({event_ts}))", f"max(unix_seconds({event_ts}))").first()
    mid = lo + (hi - lo) // 2
    late = f"topic = 'road-events' AND coalesce(unix_seconds({event_ts}) < {mid}, false)"
    folder = tmp_path / "estate" / "topic_records.parquet"
    # batch 0: on-time road events; batch 1: item actions only, while the
    # watermark from batch 0 takes effect; batch 2: the old road events
    batches = [f"topic = 'road-events' AND NOT ({late})", "topic <> 'road-events'", late]
    for i, cond in enumerate(batches):
        part = tmp_path / f"part{i}"
        rows = records.where(cond)
        if i == 2:
            # old events delivered now: broker time after everything else
            rows = rows.withColumn("record_ts", rows["record_ts"] + F.expr("INTERVAL 30 DAYS"))
        rows.coalesce(1).write.parquet(str(part))
        f = next(p for p in os.listdir(part) if p.endswith(".parquet"))
        folder.mkdir(parents=True, exist_ok=True)
        target = folder / f"part-{i}.parquet"
        os.replace(part / f, target)
        # the old events arrive after the new ones
        os.utime(target, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
    monkeypatch.setattr(T, "MAX_FILES_PER_TRIGGER", 1)
    data_dir = str(tmp_path / "estate")
    on_time = duckdb.connect()
    on_time.execute("SET TimeZone = 'UTC'")
    on_time.execute(f"CREATE VIEW topic_records AS SELECT * FROM read_parquet(['{folder}/part-0.parquet', '{folder}/part-1.parquet'])")
    assert_same(T.watermarked_camera_windows(spark, data_dir), on_time, T.TOPIC_SQL["traffic_speed_windows"])
    # the exact job keeps every late event
    every = duckdb.connect()
    every.execute("SET TimeZone = 'UTC'")
    every.execute(f"CREATE VIEW topic_records AS SELECT * FROM read_parquet('{folder}/*.parquet')")
    assert_same(T.traffic_speed_windows(spark, data_dir), every, T.TOPIC_SQL["traffic_speed_windows"])
    assert_same(T.traffic_speed_windows(spark, src), every, T.TOPIC_SQL["traffic_speed_windows"])


def test_restart_of_upsert_and_per_event_jobs(spark, data_root, tmp_path):
    data_dir = f"{data_root}/sf0.01"
    for job in (T.traffic_minute_snapshot, T.item_running_count_per_event):
        out = str(tmp_path / job.__name__)
        first = sorted(tuple(r) for r in job(spark, data_dir, out).collect())
        # the same checkpoint finds nothing new: the stored result is unchanged
        again = sorted(tuple(r) for r in job(spark, data_dir, out).collect())
        assert first == again


def by_hours(spark, src, folder, hours):
    """Write some hours' road records as one file per hour, in the order of arrival."""
    folder.mkdir(parents=True, exist_ok=True)
    records = spark.read.parquet(f"{src}/topic_records.parquet").where("topic = 'road-events'")
    for i in hours:
        at = 1_709_510_400 + 3600 * i  # 2024-03-04 00:00 UTC
        part = folder.parent / f"hour{i}"
        records.where(F.unix_seconds("record_ts").between(at, at + 3599)).coalesce(1).write.parquet(str(part))
        os.replace(next(part.glob("*.parquet")), folder / f"part-{i}.parquet")
        os.utime(folder / f"part-{i}.parquet", (1_700_000_000 + 60 * i,) * 2)


def test_hours_in_one_batch_or_many_and_after_a_restart(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(T, "MAX_FILES_PER_TRIGGER", 1)
    data_dir, out = str(tmp_path / "estate"), str(tmp_path / "out")
    folder = tmp_path / "estate" / "topic_records.parquet"
    by_hours(spark, f"{data_root}/sf0.01", folder, range(9, 12))
    T.hourly_camera_windows(spark, data_dir, out).count()
    by_hours(spark, f"{data_root}/sf0.01", folder, range(12, 15))
    for _ in range(2):  # go on with the new hours; then find nothing new
        assert_same(T.hourly_camera_windows(spark, data_dir, out), duck(data_dir), T.TOPIC_SQL["hourly_camera_windows"])
    assert_same(T.late_drops(spark, out), duck(data_dir), T.TOPIC_SQL["hourly_late_drops"])
    # what the last batch carries on has only windows that may still change
    carried = spark.read.parquet(f"{out}/windows").where("open AND batch_id = 5")
    clock = spark.read.parquet(f"{out}/clock/batch_id=5").first()
    assert carried.agg(F.min("window_end")).first()[0] > clock.before - 600


def test_a_repeated_batch_leaves_the_tables_unchanged(spark, data_root, tmp_path):
    from tessera.streaming.tables import BucketTable
    table = BucketTable(spark, str(tmp_path / "t"), "day string, n long", F.col("day"))
    total = lambda rows: rows.groupBy("day").agg(F.sum("n").alias("n")).where("n != 0")
    rows = lambda **days: spark.createDataFrame(list(days.items()), "day string, n long")
    read = lambda batch=None: {r.day: r.n for r in table.read(batch).collect()}
    table.merge(rows(a=1, b=2), 0, total)
    for _ in range(2):
        table.merge(rows(b=3, c=4), 1, total)
        assert read() == {"a": 1, "b": 5, "c": 4} and read(0) == {"a": 1, "b": 2}
    assert table.merge(rows(b=-5), 2, total) == {"b"} and read() == {"a": 1, "c": 4}
    assert table.versions(2) == {"a": 0, "c": 1}


def test_window_and_snapshot_tables_are_stored(spark, data_root, tmp_path):
    data_dir, out = f"{data_root}/sf0.01", str(tmp_path / "out")
    got = T.traffic_minute_snapshot(spark, data_dir, out)
    stored = spark.read.parquet(f"{out}/snapshot/rows/batch_id=0").drop("bucket")
    assert got.exceptAll(stored).isEmpty() and stored.exceptAll(got).isEmpty()
    assert spark.read.parquet(f"{out}/windows/rows").count() > stored.count()


@pytest.fixture()
def subscription(spark, tmp_path):
    from tessera.streaming.subscriptions import Subscription
    schema = "topic string, partition int, offset long, key string, value string, record_ts timestamp"

    def open_log(last):
        # a made-up log: one record a minute, every third delivered twice
        rows = [(t, p, o, None, f"{t}{p}{o}") for t in ("road-a", "road-b", "my-road-a") for p in (0, 1) for o in range(5, last) for _ in range(1 + (o % 3 == 0))]
        log = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string")
        log = log.withColumn("record_ts", F.timestamp_seconds(F.col("offset") * 60))
        return Subscription(log.select("topic", "partition", "offset", "key", "value", "record_ts"), str(tmp_path / "sub"), "road-.*|b")

    return open_log


def test_subscription_seeks_polls_and_resumes(spark, subscription):
    offsets = lambda rows: sorted((r.topic, r.partition, r.offset) for r in rows.collect())
    want = lambda **parts: sorted((f"road-{k[0]}", int(k[1]), o) for k, r in parts.items() for o in r)
    first = subscription(20)
    first.start_at(F.timestamp_seconds(F.lit(18 * 60)))
    first.seek(spark.createDataFrame([("road-a", 1, 10), ("my-road-a", 1, 5), ("none", 0, 1)], "topic string, partition int, next_offset long"))
    assert offsets(first.poll()) == want(a0=range(18, 20), a1=range(10, 20), b0=range(18, 20), b1=range(18, 20))
    assert first.poll().isEmpty()
    again = subscription(23)  # opened anew, on a log that has grown
    assert offsets(again.poll()) == want(a0=range(20, 23), a1=range(20, 23), b0=range(20, 23), b1=range(20, 23))
    assert again.starting_offsets() == '{"road-a": {"0": 23, "1": 23}, "road-b": {"0": 23, "1": 23}}'


def test_poll_that_failed_before_its_commit_is_repeated(spark, subscription, monkeypatch):
    place = subscription(9)
    monkeypatch.setattr(place, "commit", lambda positions: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        place.poll()
    monkeypatch.undo()
    assert place.poll().count() == 16 and spark.read.parquet(f"{place.path}/delivered").count() == 16


def test_hourly_windows_of_odd_records(spark, tmp_path, monkeypatch):
    """Made-up records: copies, broken and missing payloads, an hour without any usable event, a late event.

    Each payload is parsed once, not again by the conditions on its fields.
    """
    event = lambda camera, time, speed: f'{{"camera_id":{camera},"car_id":"c","event_time":"2024-03-04_{time}","speed":"{speed}","road_id":"r"}}'
    values = [("10:05", event('"a"', "10:04:58", 40)), ("10:05", event('"a"', "10:04:58", 40)), ("10:50", event('"b"', "10:49:00", 30)), ("10:51", event('""', "10:49:00", 30)),
              ("11:10", "{broken"), ("11:20", None), ("12:01", event('"a"', "10:38:55", 50)), ("12:02", event('"a"', "10:04:58", 70)), ("12:03", event("7", "12:03:00", 70)),
              ("12:04", event('"a"', "no time", 70)), ("12:05", event('"b"', "12:04:00", "fast")), ("12:06", event('"b"', "12:05:30", -20)), ("12:07", event('"b"', "12:05:31", 20))]
    rows = [("road-events", 0, i, None, v, f"2024-03-04 {t}:00") for i, (t, v) in enumerate(values)]
    df = spark.createDataFrame([*rows, rows[0], rows[4], rows[7]], "topic string, partition int, offset long, key string, value string, record_ts string")
    df.withColumn("record_ts", F.col("record_ts").cast("timestamp")).coalesce(1).write.parquet(f"{tmp_path}/topic_records.parquet")
    plans, usable = [], T._usable

    def watched(events, key):
        plans.append(usable(events, key)._jdf.queryExecution().executedPlan().toString())
        return usable(events, key)

    monkeypatch.setattr(T, "_usable", watched)
    out = str(tmp_path / "out")
    assert_same(T.hourly_camera_windows(spark, str(tmp_path), out), duck(str(tmp_path)), T.TOPIC_SQL["hourly_camera_windows"])
    assert_same(T.late_drops(spark, out), duck(str(tmp_path)), T.TOPIC_SQL["hourly_late_drops"])
    assert plans and not any("from_json" in plan.split("InMemoryRelation")[0] for plan in plans)


def test_slices_meet_their_watermarks_without_a_shuffle(spark):
    from tessera.streaming.hourly import with_marks
    slices = spark.range(6).select((F.col("id") % 3).alias("hour"), "id")
    marked = with_marks(slices, {0: None, 1: 50})
    assert sorted((r.id, r.mark) for r in marked.where("hour = 1").collect()) == [(1, 50), (4, 50)]
    assert {r.mark for r in marked.where("hour = 0").collect()} == {None} and marked.count() == 4
    assert "hashpartitioning" not in marked._jdf.queryExecution().executedPlan().toString()
