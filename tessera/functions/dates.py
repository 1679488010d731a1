"""Date and time parsing as Column expressions (no Python per row)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A date written as digits Y-M-D (zero padding optional), optionally followed
# by a space or 'T' and anything after it (a time part, which is ignored).
YMD_PATTERN_HEAD = r"(?s)^([0-9]+-[0-9]+-[0-9]+)([ T].*)?\z"

# Camera and topic event times: 2024-03-04_00:02:02, always UTC.
EVENT_TIME_FORMAT = "yyyy-MM-dd_HH:mm:ss"


def ymd_date(col: Column) -> Column:
    """The calendar date written at the start of a text, or null.

    Accepts digits ``Y-M-D`` (zero padding optional) after trimming spaces,
    optionally followed by a space or 'T' and anything else (ignored).
    Impossible dates (2019-2-30, month 13), slashes and empty text give null.
    One pattern match, then a strict calendar parse.
    """
    head = F.regexp_extract(F.trim(col), YMD_PATTERN_HEAD, 1)
    return F.try_to_date(F.when(head != "", head), "y-M-d")


def with_ymd(df: DataFrame, col: str, names: tuple[str, str, str] = ("year", "month", "day")) -> DataFrame:
    """Add int year, month (1-12) and day parsed from a date text column;
    all three are null when the text holds no real date."""
    staged = df.withColumn("_date", ymd_date(F.col(col)))
    return (
        staged.withColumn(names[0], F.year("_date"))
        .withColumn(names[1], F.month("_date"))
        .withColumn(names[2], F.dayofmonth("_date"))
        .drop("_date")
    )


def ymd_parts(col: Column) -> tuple[Column, Column, Column]:
    """(year, month, day) of ``ymd_date(col)`` as Column expressions."""
    d = ymd_date(col)
    return F.year(d), F.month(d), F.dayofmonth(d)


def parse_event_time(col: Column) -> Column:
    """Strict 'yyyy-MM-dd_HH:mm:ss' in UTC; null when it does not parse.

    The result is a session-zone timestamp; callers set the session to UTC.
    """
    return F.try_to_timestamp(col, F.lit(EVENT_TIME_FORMAT))


def time_keys(ts: Column) -> tuple[Column, Column, Column]:
    """(day 'yyyyMMdd', minute 'HHmm', epoch milliseconds) of a timestamp."""
    return F.date_format(ts, "yyyyMMdd"), F.date_format(ts, "HHmm"), F.unix_millis(ts)
