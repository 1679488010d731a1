import math

from tessera.plans import access as A
from tests.compare import assert_same, duck


def test_top_sites(spark, data_dir):
    con = duck(data_dir)
    assert_same(A.top_sites_by_page_views(spark, data_dir), con, A.TOP_SITES_BY_PAGE_VIEWS_SQL)
    assert_same(A.top_sites_by_unique_visitors(spark, data_dir), con, A.TOP_SITES_BY_UNIQUE_VISITORS_SQL)


def test_grid_and_daily(spark, data_dir):
    con = duck(data_dir)
    assert_same(A.site_action_grid(spark, data_dir), con, A.SITE_ACTION_GRID_SQL)
    assert_same(A.daily_site_report(spark, data_dir), con, A.DAILY_SITE_REPORT_SQL)
    assert_same(A.site_new_visitors(spark, data_dir), con, A.SITE_NEW_VISITORS_SQL)
    assert_same(A.site_visitor_retention(spark, data_dir), con, A.SITE_VISITOR_RETENTION_SQL)


def test_sessions_end_after_half_an_hour(spark, tmp_path, out_dir):
    # made-up log lines: the second comes exactly 30 minutes after the first, the third a millisecond later than that
    half = 1_800_000
    times = [half, 2 * half, 3 * half + 1]
    lines = [f"10.0.0.1\tnorth\t1970-01-01\t{t}\t\t{site}\tView\n" for t, site in zip(times, ('a "b', "", " "))]
    (tmp_path / "log.txt").write_text("".join(lines))
    got = A.log_sessions(spark, str(tmp_path / "log.txt"), out_dir).orderBy("session_start").collect()
    assert [(r.views, r.sites) for r in got] == [(2, 1), (1, 1)]


def test_approx_unique_visitors_within_bound(spark, data_dir):
    exact = dict(duck(data_dir).execute(
        "SELECT site, count(DISTINCT ip) FROM access_log WHERE site IS NOT NULL GROUP BY site").fetchall())
    got = {r.site: r.uv_estimate for r in A.approx_unique_visitors(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for site, n in exact.items():
        assert abs(got[site] - n) <= math.ceil(0.05 * n), (site, got[site], n)


def test_grid_takes_actions_from_every_row(spark):
    from tessera.operators.aggregates import full_grid_counts
    # made-up log rows: 'Buy' only occurs on a row without a site
    df = spark.createDataFrame([("a", "View"), ("a", "View"), ("b", "Click"), (None, "Buy"), ("c", None)],
                               "site string, action string")
    got = sorted(tuple(r) for r in full_grid_counts(df, "site", "action", "views").collect())
    want = sorted((s, a, n) for s, a, n in [
        ("a", "Buy", 0), ("a", "Click", 0), ("a", "View", 2), ("b", "Buy", 0), ("b", "Click", 1), ("b", "View", 0),
        ("c", "Buy", 0), ("c", "Click", 0), ("c", "View", 0)])
    assert got == want
