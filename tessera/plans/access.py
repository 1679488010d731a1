"""Jobs over the web access log ``access_log(ip, region, visit_date,
epoch_ms, user_id, site, action)``: page views, unique visitors and daily
site reports.

Sites are compared exactly as stored (case and trailing spaces matter) and
null sites are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.aggregates import full_grid_counts
from tessera.operators.topn import top_k
from tessera.session import new_run_dir, read_table
from tessera.sources import files

# Relative standard deviation asked of the HyperLogLog++ sketch; the typical
# error is about this size and stays well inside 5% per site.
UV_RELATIVE_SD = 0.01

LINE_FIELDS = "ip string, region string, visit_date string, epoch_ms bigint, user_id bigint, site string, action string"
# A visit ends after 30 minutes without a line.  Half a millisecond more keeps
# lines that are exactly 30 minutes apart together.
SESSION_GAP = "30 minutes 500 microseconds"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "access_log")


def page_views(log: DataFrame) -> DataFrame:
    """Rows per non-null site: ``(site, pv)``."""
    return log.where(F.col("site").isNotNull()).groupBy("site").agg(F.count(F.lit(1)).alias("pv"))


def unique_visitors(log: DataFrame) -> DataFrame:
    """Exact distinct ip addresses per non-null site: ``(site, uv)``."""
    return log.where(F.col("site").isNotNull()).groupBy("site").agg(F.count_distinct("ip").alias("uv"))


def top_sites_by_page_views(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k sites with the most page views, ties by site ascending."""
    return top_k(page_views(_log(spark, data_dir)), [F.desc("pv"), F.asc("site")], k)


def top_sites_by_unique_visitors(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k sites with the most distinct visitor addresses."""
    return top_k(unique_visitors(_log(spark, data_dir)), [F.desc("uv"), F.asc("site")], k)


def site_action_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts for every known (site, action) pair, zero when none."""
    return full_grid_counts(_log(spark, data_dir), "site", "action", name="views")


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct ip addresses per site (HyperLogLog++ sketches,
    merged partially, so memory per site is fixed whatever the log size)."""
    log = _log(spark, data_dir).where(F.col("site").isNotNull())
    return log.groupBy("site").agg(F.approx_count_distinct("ip", UV_RELATIVE_SD).alias("uv_estimate"))


def daily_site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of ``epoch_ms`` and site: page views, distinct ips and
    distinct known users."""
    log = _log(spark, data_dir).where(F.col("site").isNotNull())
    # UTC calendar day by integer arithmetic, independent of the session zone
    day = F.date_from_unix_date(F.floor(F.col("epoch_ms") / 86_400_000).cast("int")).alias("day")
    return log.groupBy(day, "site").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("ip").alias("uv"), F.count_distinct("user_id").alias("users")
    )


def site_new_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and UTC day: addresses seen at that site for the first time.

    Each (site, ip) keeps its first day (a partial minimum), then the first
    days are counted, so a busy site never sends its raw rows to one task.
    """
    log = _log(spark, data_dir).where(F.col("site").isNotNull())
    day = F.date_from_unix_date(F.floor(F.col("epoch_ms") / 86_400_000).cast("int"))
    first = log.groupBy("site", "ip").agg(F.min(day).alias("day"))
    return first.groupBy("day", "site").agg(F.count(F.lit(1)).alias("new_visitors"))


def site_visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """New visitors of a site by day, and how many were back after so many days.

    Each (site, ip) is reduced to its set of days, which the calendar bounds,
    before visitors are counted.
    """
    day = F.date_from_unix_date(F.floor(F.col("epoch_ms") / 86_400_000).cast("int"))
    log = _log(spark, data_dir).where(F.col("site").isNotNull() & F.col("ip").isNotNull() & F.col("epoch_ms").isNotNull())
    days = log.groupBy("site", "ip").agg(F.collect_set(day).alias("days"))
    visits = days.select("site", F.array_min("days").alias("first_day"), F.explode("days").alias("day"))
    return visits.groupBy("site", "first_day", F.date_diff("day", "first_day").alias("days_after")).agg(F.count("*").alias("visitors"))


def log_sessions(spark: SparkSession, lines_path: str, out_dir: str | None = None) -> DataFrame:
    """Visits in a click log that is kept as tab-separated text.

    A visitor is an ip.  Lines are merged into sessions in each task before the
    shuffle, so a busy address does not send all its lines to one task.  The
    stored sessions are rebalanced first: small partitions are merged, large
    ones split.
    """
    out = out_dir or new_run_dir(spark, "log_sessions")
    log = files.read_delimited(spark, lines_path, "\t", LINE_FIELDS).select("ip", "site", F.timestamp_millis("epoch_ms").alias("at"))
    sessions = log.groupBy("ip", F.session_window("at", SESSION_GAP)).agg(
        F.min("at").alias("session_start"), F.max("at").alias("session_end"), F.count("*").alias("views"),
        F.size(F.collect_set("site")).cast("bigint").alias("sites"))
    return files.materialize(sessions.drop("session_window").hint("rebalance"), f"{out}/sessions")


TOP_SITES_BY_PAGE_VIEWS_SQL = """
SELECT site, count(*) AS pv FROM access_log WHERE site IS NOT NULL
GROUP BY site ORDER BY pv DESC, site LIMIT 5
"""

TOP_SITES_BY_UNIQUE_VISITORS_SQL = """
SELECT site, count(DISTINCT ip) AS uv FROM access_log WHERE site IS NOT NULL
GROUP BY site ORDER BY uv DESC, site LIMIT 5
"""

SITE_ACTION_GRID_SQL = """
WITH s AS (SELECT DISTINCT site FROM access_log WHERE site IS NOT NULL),
     a AS (SELECT DISTINCT action FROM access_log WHERE action IS NOT NULL),
     c AS (SELECT site, action, count(*) AS n FROM access_log GROUP BY ALL)
SELECT s.site, a.action, coalesce(c.n, 0) AS views
FROM s CROSS JOIN a LEFT JOIN c ON c.site = s.site AND c.action = a.action
"""

DAILY_SITE_REPORT_SQL = """
SELECT CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day, site,
       count(*) AS pv, count(DISTINCT ip) AS uv, count(DISTINCT user_id) AS users
FROM access_log WHERE site IS NOT NULL GROUP BY ALL
"""

SITE_NEW_VISITORS_SQL = """
WITH f AS (SELECT site, ip, min(CAST(make_timestamp(epoch_ms * 1000) AS DATE)) AS day
           FROM access_log WHERE site IS NOT NULL GROUP BY ALL)
SELECT day, site, count(*) AS new_visitors FROM f GROUP BY ALL
"""

SITE_VISITOR_RETENTION_SQL = """
WITH v AS (SELECT DISTINCT site, ip, CAST(make_timestamp(epoch_ms * 1000) AS DATE) AS day FROM access_log WHERE site IS NOT NULL),
     f AS (SELECT *, min(day) OVER (PARTITION BY site, ip) AS first_day FROM v)
SELECT site, first_day, CAST(day - first_day AS INTEGER) AS days_after, count(*) AS visitors FROM f GROUP BY ALL
"""

LOG_SESSIONS_SQL = """
WITH l AS (SELECT ip, site, epoch_ms, lag(epoch_ms) OVER (PARTITION BY ip ORDER BY epoch_ms) AS before FROM access_log),
     s AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR epoch_ms - before > 1800000)
                  OVER (PARTITION BY ip ORDER BY epoch_ms) AS session FROM l)
SELECT ip, make_timestamp(min(epoch_ms) * 1000) AS session_start, make_timestamp(max(epoch_ms) * 1000) AS session_end,
       count(*) AS views, count(DISTINCT nullif(site, '')) AS sites
FROM s GROUP BY ip, session
"""
