import math

import pytest

from tessera.plans import traffic as T
from tests.compare import assert_same, duck

JOBS = {
    "traffic_feed_clean": T.traffic_feed_clean,
    "traffic_feed_publish": T.traffic_feed_publish,
    "traffic_time_keys": T.traffic_time_keys,
    "camera_feed_quality_report": T.camera_feed_quality_report,
    "hourly_slowest_roads": T.hourly_slowest_roads,
    "camera_minute_features": T.camera_minute_features,
    "camera_relations": T.camera_relations,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_traffic_job_matches_sql(spark, data_dir, name):
    assert_same(JOBS[name](spark, data_dir), duck(data_dir), T.TRAFFIC_SQL[name])


def test_quarantine_holds_dropped_lines(spark, data_dir, out_dir):
    report = {r.reason: r.lines for r in T.camera_feed_quality_report(spark, data_dir, out_dir).collect()}
    quarantined = spark.read.parquet(f"{out_dir}/quarantine")
    assert quarantined.count() == sum(v for k, v in report.items() if k != "kept")
    assert report["kept"] == T.traffic_feed_clean(spark, data_dir).count()


def test_median_within_rank_bound(spark, data_dir):
    con = duck(data_dir)
    speeds = {}
    for cam, sp in con.execute(T.CLEAN_SQL + "SELECT a[1], speed FROM r WHERE reason = 'kept'").fetchall():
        speeds.setdefault(cam, []).append(sp)
    for r in T.approx_camera_speed_median(spark, data_dir).collect():
        vals = sorted(speeds[r.camera_id])
        assert r.events == len(vals)
        target = math.ceil(len(vals) / 2)
        slack = math.ceil(0.01 * len(vals))
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.median_speed]
        assert any(abs(k - target) <= slack for k in ranks), (r.camera_id, r.median_speed)


def test_road_speed_profile(spark, data_dir):
    got = T.road_speed_profile(spark, data_dir)
    assert_same(got.drop("median_speed"), duck(data_dir), T.ROAD_SPEED_PROFILE_SQL)
    speeds = {}
    for r in T.traffic_feed_clean(spark, data_dir).collect():
        speeds.setdefault((r.road_id, r.event_time[11:13]), []).append(r.speed)
    for r in got.collect():
        values = sorted(speeds[r.road_id, f"{r.hour:02d}"])
        if len(values) == r.events:  # no unreadable times in the group
            middle, slack = math.ceil(r.events / 2), math.ceil(0.01 * r.events)
            assert r.median_speed in values[max(0, middle - slack - 1):middle + slack]


def test_cleaning_rules_on_built_lines(spark):
    # made-up camera lines covering each drop rule
    good = "310900000001,1,ABC12345,4,2024-03-04_00:00:01,Q10,{sp},3,1,96,img1,,310104,R00001"
    rows = [("f", 1, ";comment"), ("f", 2, "a,b,c"), ("f", 3, good.replace("ABC12345", "00000000").format(sp=50)),
            ("f", 4, good.format(sp=255)), ("f", 5, good.format(sp=0)), ("f", 6, good.format(sp="")),
            ("f", 7, good.format(sp="--")), ("f", 8, good.format(sp=42)), ("f", 9, good.format(sp=42) + ",extra")]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    got = {r.line_no: r.reason for r in T.with_reason(df).collect()}
    assert got == {1: "comment", 2: "short", 3: "unread_plate", 4: "bad_speed", 5: "bad_speed",
                   6: "bad_speed", 7: "bad_speed", 8: "kept", 9: "kept"}
    clean = T.clean_traffic(df).collect()
    assert [(r.camera_id, r.speed, r.road_id) for r in clean] == [("310900000001", 42, "R00001")] * 2
