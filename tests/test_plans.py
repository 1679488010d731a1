"""Physical plan properties that matter at scale."""

from tessera.plans import access, cells, people, posts, readings, traffic


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_readings_limits_before_shuffle_and_broadcasts_dictionary(spark, data_root):
    d = f"{data_root}/sf0.01"
    top = readings.top_readings(spark.read.parquet(f"{d}/readings.parquet"), spark.read.parquet(f"{d}/locations.parquet"))
    plan = plan_of(top)
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert "BroadcastHashJoin" in plan


def test_cell_scans_push_filters_into_the_scan(spark, data_root):
    plan = plan_of(cells.cells_prefix_scan(spark, f"{data_root}/sf0.01"))
    assert "StringStartsWith(row_key,00000000)" in plan
    assert "EqualTo(family,cf)" in plan


def test_counts_combine_map_side(spark, data_root):
    d = f"{data_root}/sf0.01"
    for df in (access.page_views(spark.read.parquet(f"{d}/access_log.parquet")),
               people.class_score_stats(spark, d), people.band_counts(spark, d)):
        plan = plan_of(df)
        assert "partial_" in plan, plan


def test_column_pruning_reaches_the_scan(spark, data_root):
    plan = plan_of(access.top_sites_by_page_views(spark, f"{data_root}/sf0.01"))
    assert "ReadSchema: struct<site:string>" in plan


def test_builtin_jobs_run_no_python(spark, data_root):
    d = f"{data_root}/sf0.01"
    for df in (traffic.traffic_feed_clean(spark, d), posts.scaled_word_count(spark, d),
               people.score_times_ten(spark, d), people.class_score_rank(spark, d)):
        plan = plan_of(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, plan
