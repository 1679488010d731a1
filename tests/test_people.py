import pytest

from tessera.plans import people as P
from tests.compare import assert_same, duck

JOBS = {
    "member_id_union_all": P.member_id_union_all,
    "member_id_intersect": P.member_id_intersect,
    "members_without_scores": P.members_without_scores,
    "member_score_cogroup": P.member_score_cogroup,
    "derived_self_join": P.derived_self_join,
    "class_count_per_row": P.class_count_per_row,
    "class_score_rank": P.class_score_rank,
    "class_score_row_number": P.class_score_row_number,
    "class_score_stats": P.class_score_stats,
    "class_truncated_average": P.class_truncated_average,
    "class_score_distribution": P.class_score_distribution,
    "class_score_counts": P.class_score_counts,
    "two_smallest_scores_per_class": P.two_smallest_scores_per_class,
    "two_smallest_score_list": P.two_smallest_score_list,
    "score_band": P.score_band_rows,
    "band_counts": P.band_counts,
    "explode_tagged_scores": P.explode_tagged_scores,
    "score_times_ten": P.score_times_ten,
    "member_average_udaf": P.member_average_udaf,
    "masked_member_names": P.masked_member_names,
    "parity_score_counts": P.parity_score_counts,
    "observed_weight_metrics": P.observed_weight_metrics,
}
SQL = {**P.SET_SQL, **P.CLASS_SQL, **P.SCALAR_SQL}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_people_job_matches_sql(spark, data_dir, name):
    assert_same(JOBS[name](spark, data_dir), duck(data_dir), SQL[name])


def test_truncation_toward_zero(spark):
    from tessera.operators.aggregates import keyed_average, keyed_stats
    df = spark.createDataFrame([("up", 7), ("up", 8), ("down", -7), ("down", -8), ("one", 3), ("none", None)], "k string, v int")
    assert {r.k: r.avg for r in keyed_average(df, "k", "v").collect()} == {"up": 7, "down": -7, "one": 3, "none": None}
    assert {r.k: r.sum for r in keyed_stats(df, "k", "v").collect()} == {"up": 15, "down": -15, "one": 3, "none": None}


def test_registered_functions_from_sql(spark):
    from tessera.operators.udfs import register_truncated_average, register_truncated_mean
    # made-up scores: truncation toward zero, an all-null group and a negative mean
    df = spark.createDataFrame([(1, 5), (1, 6), (2, None), (3, -7), (3, -2)], "m int, s int")
    df.createOrReplaceTempView("scores_for_functions")
    mean = register_truncated_mean(spark)
    agg = register_truncated_average(spark)
    got = {r.m: r.a for r in spark.sql(
        f"SELECT m, {mean}(sum(s), count(s)) AS a FROM scores_for_functions GROUP BY m").collect()}
    assert got == {1: 5.0, 2: None, 3: -4.0}
    got = {r.m: r.a for r in spark.sql(
        f"SELECT m, {agg}(s) AS a FROM scores_for_functions GROUP BY m").collect()}
    assert got == {1: 5.0, 2: None, 3: -4.0}
