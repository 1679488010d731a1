"""Operators on small rows built here, with the expected results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from tessera.operators import aggregates as A
from tessera.operators import relational as R
from tessera.operators import topn as N
from tessera.operators import windows as W
from tessera.plans.people import score_band


def test_subtract_keeps_duplicates_of_the_left(spark):
    left = spark.createDataFrame([(9,), (9,), (2,), (None,)], "v int")
    right = spark.createDataFrame([(2,), (6,)], "v int")
    assert sorted(r.v or 0 for r in R.subtract_keep_duplicates(left, right).collect()) == [0, 9, 9]


def test_cogroup_lists_both_sides(spark):
    left = spark.createDataFrame([("oak", 3), ("oak", 1), ("elm", 8)], "k string, v int")
    right = spark.createDataFrame([("oak", 5), ("ash", 2), ("ash", 2)], "k string, v int")
    got = {r.k: (list(r.left_values), list(r.right_values)) for r in R.cogroup(left, right, "k", "v", "v").collect()}
    assert got == {"oak": ([1, 3], [5]), "elm": ([8], []), "ash": ([], [2, 2])}


def test_smallest_list_per_key(spark):
    df = spark.createDataFrame([("oak", 30), ("oak", 10), ("oak", 20), ("elm", 7)], "k string, v int")
    assert {r.k: list(r.values) for r in N.smallest_list_per_key(df, "k", "v", 2).collect()} == {"oak": [10, 20], "elm": [7]}


def test_observed_metrics_follow_the_write(spark):
    observed, seen = A.observe_metrics(spark.range(4), "w", [F.count("id").alias("c"), F.sum("id").alias("s")])
    observed.write.format("noop").mode("overwrite").save()
    assert (seen.get["c"], seen.get["s"]) == (4, 6)


def test_grid_has_no_limit_on_columns(spark):
    df = spark.range(10_500).select(F.lit("site").alias("a"), F.col("id").cast("string").alias("b"))
    assert A.full_grid_counts(df, "a", "b").count() == 10_500


def test_keep_most_frequent_lines(spark):
    # one line twice, four others once: second place is a four-way tie, broken by text
    lines = spark.createDataFrame([("x",), ("x",), ("b",), ("a",), ("d",), ("c",)], "line string")
    got = sorted(r.line for r in R.keep_most_frequent(lines, "line", 2).collect())
    assert got == ["a", "x", "x"]


def test_windows_and_bands(spark):
    s = spark.createDataFrame([("p", 4, 70), ("q", 4, 70), ("r", 4, 95), ("p", 5, None)], "name string, class int, score int")
    assert sorted((r["class"], r.num) for r in W.partition_count(s, ["class"], "score").collect()) == [(4, 3), (4, 3), (4, 3), (5, 0)]
    assert {(r.name, r["rank"]) for r in W.rank_desc(s, ["class"], "score").where("class = 4").collect()} == {("r", 1), ("p", 2), ("q", 2)}
    numbered = W.row_number_by_ranges(s, ["class"], [F.desc("score"), F.asc("name")], "n").where("class = 4")
    assert {(r.name, r.n) for r in numbered.collect()} == {("r", 1), ("p", 2), ("q", 3)}
    assert {r.ox for r in s.where("score = 95").select(score_band(F.col("score")).alias("ox")).collect()} == {"good"}


def test_top_k_breaks_ties(spark):
    df = spark.createDataFrame([("w", 6), ("x", 2), ("y", 6)], "site string, pv int")
    assert [r.site for r in N.top_k(df, [F.desc("pv"), F.desc("site")], 2).collect()] == ["y", "w"]


@pytest.fixture()
def dictionary(spark, tmp_path):
    from tessera.operators.lookup import write_sorted_file
    rows = spark.createDataFrame([(f"k{i:03}", f"v{i}") for i in range(500)] + [(None, "x"), ("null", None)], "key string, name string")
    return write_sorted_file(rows, str(tmp_path / "dictionary"), "key", "name")


@pytest.fixture()
def recorded(dictionary, tmp_path):
    """A connection that leaves a file for every opening and closing."""
    import uuid

    from tessera.operators.lookup import SortedFile

    class Recorded(SortedFile):
        def __enter__(self):
            (tmp_path / f"opened-{uuid.uuid4()}").touch()
            return super().__enter__()

        def __exit__(self, *error):
            (tmp_path / f"closed-{uuid.uuid4()}").touch()
            super().__exit__(*error)

        def look_up(self, keys):
            assert "bad" not in keys.to_pylist()
            return super().look_up(keys)

    return lambda: Recorded(dictionary), lambda: [len(list(tmp_path.glob(f"{what}-*"))) for what in ("opened", "closed")]


def test_one_connection_for_each_partition(spark, recorded):
    from tessera.operators.lookup import enrich_partitions
    connect, count = recorded
    keys = ["k007", "k499", "k500", "a", None, "null", "k007"] * 40
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key string, n int").repartition(5)
    got = enrich_partitions(rows, connect, "key", "name").collect()
    want = {"k007": "v7", "k499": "v499"}
    assert len(got) == len(keys) and all(r.name == want.get(r.key) for r in got)
    assert count() == [5, 5]


def test_connection_closes_after_a_failure(spark, recorded):
    from tessera.operators.lookup import enrich_partitions
    connect, count = recorded
    with pytest.raises(Exception, match="AssertionError"):
        enrich_partitions(spark.createDataFrame([("bad",)], "key string").coalesce(1), connect, "key", "name").collect()
    opened, closed = count()
    assert opened == closed > 0


def test_lookup_reads_few_row_groups(dictionary, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    from tessera.operators.lookup import SortedFile
    table = pq.read_table(dictionary.removeprefix("file:"))
    pq.write_table(table, tmp_path / "grouped.parquet", row_group_size=50)
    with SortedFile(str(tmp_path / "grouped.parquet")) as source:
        assert source.look_up(pa.array(["k000", "k049", "k120"])).to_pylist() == ["v0", "v49", "v120"]
        assert set(source.groups) == {0, 2}
