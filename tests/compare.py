"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = (
    "camera_lines topic_records readings locations access_log posts members "
    "exam_scores cell_log samples customer orders nation part lineitem"
).split()


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (1, round(v, 6) + 0.0)
    if isinstance(v, dict):
        return (2, tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if hasattr(v, "asDict"):
        return (3, tuple(_norm(x) for x in v))
    if isinstance(v, (list, tuple)):
        return (3, tuple(_norm(x) for x in v))
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        v = v.replace(tzinfo=None)
    return (1, v)


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()], [d[0] for d in con.description]


def assert_same(df, con, sql):
    got = sorted(rows_of_spark(df), key=repr)
    want, names = rows_of_duck(con, sql)
    want = sorted(want, key=repr)
    assert df.columns == names, (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)
