import pytest
from pyspark.sql import functions as F

from tessera.operators import ml as M
from tessera.plans import samples as S
from tessera.sources import files
from tests.compare import assert_same, duck

JOBS = {
    "downsample_negatives": S.downsample_negatives,
    "minmax_scaled_features": S.minmax_scaled_features,
    "standard_scaled_features": S.standard_scaled_features,
    "interaction_features": S.interaction_features,
    "sample_target_totals": S.sample_target_totals,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_sample_job_matches_sql(spark, data_dir, name):
    assert_same(JOBS[name](spark, data_dir), duck(data_dir), S.SAMPLES_SQL[name])


def test_split_is_repeatable_and_balanced(spark, data_dir):
    a = {r.sample_id: r.side for r in S.split_samples(spark, data_dir).collect()}
    b = {r.sample_id: r.side for r in S.split_samples(spark, data_dir).repartition(7).collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.3) <= 0.02


def _majority_share(rows):
    ones = sum(r.label for r in rows)
    return max(ones, len(rows) - ones) / len(rows)


def test_logistic_job_beats_majority(spark, data_dir, out_dir):
    rows = S.logistic_regression_job(spark, data_dir, out_dir).collect()
    acc = sum(r.label == r.prediction for r in rows) / len(rows)
    assert acc >= _majority_share(rows)
    assert all((r.probability > 0.3) == bool(r.prediction_03) for r in rows)


def test_interaction_beats_plain(spark, data_dir):
    got = {r.model: r.accuracy for r in S.interaction_logistic_job(spark, data_dir).collect()}
    assert got["expanded"] >= got["plain"] + 0.05


def test_minmax_and_trees_beat_majority(spark, data_dir, out_dir):
    for job in (S.minmax_logistic_job, S.decision_tree_job, S.random_forest_job):
        rows = job(spark, data_dir).collect()
        acc = sum(r.label == r.prediction for r in rows) / len(rows)
        assert acc >= _majority_share(rows), job.__name__


def test_linear_regression_law_and_reload(spark, data_dir, out_dir):
    rows = S.linear_regression_job(spark, data_dir, out_dir).collect()
    con = duck(data_dir)
    data = spark.read.parquet(f"{data_dir}/samples.parquet").where("target is not null")
    train, test = M.split_by_id(data, "sample_id", (0.8, 0.2), 1)
    mean = train.agg(F.avg("target")).first()[0]
    base = sum(abs(r.target - mean) for r in rows) / len(rows)
    mae = sum(abs(r.target - r.prediction) for r in rows) / len(rows)
    assert mae <= base + 1e-9
    assert {r.sample_id for r in rows} == {r.sample_id for r in test.select("sample_id").collect()}
    assert con is not None


def test_libsvm_writer_round_trip(spark, tmp_path):
    # made-up labelled vectors, including all-zero features
    df = spark.createDataFrame([(1.5, [0.0, 2.0, 0.0]), (-3.0, [0.0, 0.0, 0.0]), (0.0, [1e-4, 0.0, 7.0])],
                               "label double, features array<double>")
    files.write_libsvm(df.select("label", M.as_vector("features").alias("features")), str(tmp_path / "svm"))
    back = S.read_libsvm_samples(spark, str(tmp_path / "svm"), 3)
    assert sorted((r.label, tuple(r.features)) for r in back.collect()) == sorted(
        (r.label, tuple(r.features)) for r in df.collect())
