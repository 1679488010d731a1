import pytest

from tessera.operators import cell_snapshots as S
from tessera.operators import cells as C
from tessera.plans import catalog as K
from tessera.plans import cells as P
from tests.compare import assert_same, duck

JOBS = {
    "current_cells": P.current_cells,
    "cells_get_rows": P.cells_get_rows,
    "cells_to_rows": P.cells_to_rows,
    "cells_prefix_where": P.cells_prefix_where,
    "cells_prefix_scan": P.cells_prefix_scan,
    "cells_range_scan": P.cells_range_scan,
    "cells_delete_prefix": P.cells_delete_prefix,
    "row_field_maps": P.row_field_maps,
    "cells_table_admin": P.cells_table_admin,
    "member_cell_upsert": P.member_cell_upsert,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_cell_job_matches_sql(spark, data_dir, name):
    assert_same(JOBS[name](spark, data_dir), duck(data_dir), P.CELLS_SQL[name])


def test_member_cells(spark, data_dir):
    assert_same(K.member_cells(spark, data_dir), duck(data_dir), K.CATALOG_SQL["member_cells"])


def test_current_cell_rules(spark):
    # made-up mutations: equal-version put beats delete, delete hides older puts
    log = spark.createDataFrame([
        ("r1", "cf", "a", 1, "old", "put"), ("r1", "cf", "a", 2, None, "delete"),
        ("r2", "cf", "a", 5, None, "delete"), ("r2", "cf", "a", 5, "kept", "put"),
        ("r3", "cf", "a", 3, "b", "put"), ("r3", "cf", "a", 3, "c", "put"), ("r3", "cf", "a", 3, "c", "put"),
    ], "row_key string, family string, qualifier string, version long, value string, op string")
    got = sorted(tuple(r) for r in C.current_cells(log).collect())
    assert got == [("r2", "cf", "a", 5, "kept"), ("r3", "cf", "a", 3, "c")]


def test_prefix_where_keeps_rows_without_the_column(spark):
    cells = spark.createDataFrame([
        ("001", "cf", "name", 1, "x"), ("001", "order", "order_type", 1, "1"),
        ("002", "cf", "name", 1, "y"),
        ("003", "cf", "name", 1, "z"), ("003", "order", "order_type", 1, "2"),
        ("104", "cf", "name", 1, "w"),
    ], "row_key string, family string, qualifier string, version long, value string")
    got = sorted({r.row_key for r in C.cells_prefix_where(cells, "00", "order", "order_type", "1").collect()})
    assert got == ["001", "002"]
    got = sorted({r.row_key for r in C.cells_prefix_where(cells, "00", "order", "order_type", "1", keep_missing=False).collect()})
    assert got == ["001"]


def test_pivot_maps_and_deletes_on_built_cells(spark):
    # made-up person cells: r2 lacks age, r3 only has an order cell
    cells = spark.createDataFrame([
        ("r1", "cf", "name", 1, "ann"), ("r1", "cf", "age", 1, "30"), ("r2", "cf", "name", 2, "bo"),
        ("r3", "order", "note", 3, "x"),
    ], "row_key string, family string, qualifier string, version long, value string")
    rows = {r.row_key: (r.name, r.age) for r in C.cells_to_rows(cells, ["name", "age"]).collect()}
    assert rows == {"r1": ("ann", "30"), "r2": ("bo", None)}
    maps = {r.row_key: dict(r.fields) for r in C.hash_entries(cells).collect()}
    assert maps == {"r1": {"name": "ann", "age": "30"}, "r2": {"name": "bo"}}
    left = C.cells_delete(cells, cells.where("qualifier = 'note'"))
    assert sorted(r.row_key for r in left.collect()) == ["r1", "r1", "r2"]
    assert sorted(r.row_key for r in C.cells_range_scan(cells, "r1", "r3").collect()) == ["r1", "r1", "r2"]
    assert [r.row_key for r in C.cells_delete_prefix(cells, "r1").collect()] == ["r2", "r3"]
    puts = spark.createDataFrame([("r2", "cf", "name", 5, "bob")], "row_key string, family string, qualifier string, version long, value string")
    upserted = {(r.row_key, r.qualifier): r.value for r in C.cells_upsert(cells, puts).collect()}
    assert upserted[("r2", "name")] == "bob" and upserted[("r1", "name")] == "ann"


def test_word_counts_keep_words_of_earlier_runs(spark, tmp_path, out_dir):
    from tessera.plans.cells import cell_word_count
    for folder, text in (("one", "fern moss fern"), ("two", "moss moss reed")):
        spark.createDataFrame([("1", text)], "post_id string, text string").write.parquet(str(tmp_path / folder / "posts.parquet"))
        cells = cell_word_count(spark, str(tmp_path / folder), out_dir)
    assert {r.row_key: r.value for r in cells.collect()} == {"fern": "2", "moss": "2", "reed": "1"}


def test_snapshot_scans_match_sql(spark, data_dir, out_dir):
    S.write_snapshot(P.current(spark, data_dir), out_dir, parts=7)
    for name in ("cells_range_scan", "cells_prefix_scan", "cells_get_rows"):
        assert_same(JOBS[name](spark, data_dir, snapshot=out_dir), duck(data_dir), P.CELLS_SQL[name])


def test_snapshot_scans_open_only_their_files(spark, out_dir):
    # made-up cells: a row of many cells among short ones, and keys beyond ASCII
    rows = [(f"{k:04d}", "cf", "a", 1, "x") for k in range(400)] + [("0200", "cf", f"q{i:03d}", 1, "x") for i in range(300)]
    rows += [("\uffee", "cf", "a", 1, "x"), ("\U0001f33f", "cf", "a", 1, "x")]
    cells = spark.createDataFrame(rows, "row_key string, family string, qualifier string, version long, value string")
    S.write_snapshot(cells, out_dir, parts=10)
    files = len(S._cells(spark, out_dir).inputFiles())

    def opened(df):  # files that the scan listed for reading, once it ran
        scan = df._jdf.queryExecution().executedPlan().collectLeaves().apply(0)
        return scan.metrics().apply("numFiles").value()

    assert files == 10
    for found, want, most in (
            (S.snapshot_range(spark, out_dir, "0010", "0020"), {r for r in rows if "0010" <= r[0] < "0020"}, 1),
            (S.snapshot_prefix(spark, out_dir, "02"), {r for r in rows if r[0].startswith("02")}, 7),
            (S.snapshot_rows(spark, out_dir, ["0200"]), {r for r in rows if r[0] == "0200"}, 6),
            (S.snapshot_rows(spark, out_dir, ["\U0001f33f", "\uffee"]), {r for r in rows if r[0] > "a"}, 2)):
        assert {tuple(r) for r in found.collect()} == want and found.count() == len(want)
        assert 0 < opened(found) <= most
    assert S.snapshot_range(spark, out_dir, "5", "6").count() == S.snapshot_rows(spark, out_dir, []).count() == 0


def test_snapshot_of_no_cells(spark, out_dir):
    none = spark.createDataFrame([], "row_key string, family string, qualifier string, version long, value string")
    assert S.write_snapshot(none, out_dir).count() == 0
    assert S.snapshot_prefix(spark, out_dir, "0").count() == 0
