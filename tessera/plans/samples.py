"""Model-training jobs over ``samples(sample_id, features array<double>[12],
target double, label int)``.

Features 0 to 3 are category codes with 4, 4, 3 and 3 levels; the label
depends on the product of features 4 and 5.  Every job splits by a hash of
``sample_id`` and the seed, so its rows repeat exactly across reruns.
"""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ml as M
from tessera.session import new_run_dir, read_table
from tessera.sources import files

NUM_FEATURES = 12
CATEGORY_ARITIES = {0: 4, 1: 4, 2: 3, 3: 3}
LOGISTIC_SPLIT = ((0.7, 0.3), 11)
REGRESSION_SPLIT = ((0.8, 0.2), 1)
TREE_SEED = 17

log = logging.getLogger("tessera.samples")


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "samples")


def _vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", M.as_vector("features"))


def _write_report(spark: SparkSession, path: str, report: dict) -> None:
    """Print a job's reported figures and store them next to its outputs
    (one JSON line)."""
    for key, value in sorted(report.items()):
        print(f"{key}: {value}")
    spark.createDataFrame([(json.dumps(report, sort_keys=True),)], "value string").coalesce(1) \
        .write.mode("overwrite").text(path)


def _no_rows(df: DataFrame) -> bool:
    return df.isEmpty()


def split_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test side of every sample: 70/30 by a hash of id and seed 11."""
    weights, seed = LOGISTIC_SPLIT
    return _samples(spark, data_dir).select("sample_id", M.split_side(F.col("sample_id"), weights, seed).alias("side"))


def downsample_negatives(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """Every positive sample plus the n negatives with the smallest ids."""
    s = _samples(spark, data_dir)
    negatives = s.where(F.col("label") == 0).orderBy("sample_id").limit(n)
    return s.where(F.col("label") == 1).unionByName(negatives)


def minmax_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature rescaled to [0, 1] over all samples (constant: 0.5)."""
    s = _samples(spark, data_dir)
    if _no_rows(s):
        return s.select("sample_id", F.col("features").alias("scaled"))
    scaled = M.minmax_scale(_vectors(s))
    return scaled.select("sample_id", M.vector_to_array("scaled").alias("scaled"))


def standard_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feature centred and divided by its sample standard deviation."""
    s = _samples(spark, data_dir)
    if _no_rows(s):
        return s.select("sample_id", F.col("features").alias("scaled"))
    scaled = M.standard_scale(_vectors(s))
    return scaled.select("sample_id", M.vector_to_array("scaled").alias("scaled"))


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features 4 and 5 with their product appended."""
    s = _samples(spark, data_dir)
    a, b = F.get("features", 4), F.get("features", 5)
    return s.select("sample_id", "label", M.interaction_features(a, b).alias("expanded"))


def sample_target_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and sum of non-null targets."""
    return _samples(spark, data_dir).agg(F.count(F.lit(1)).alias("count"), F.sum("target").alias("sum"))


def linear_regression_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Elastic-net regression of target on the 12 features (80/20 split,
    seed 1); saves the model, reloads it and scores the test rows with it.
    Test MAE and training RMSE are written to ``report``."""
    out = out_dir or new_run_dir(spark, "linear_regression_job")
    weights, seed = REGRESSION_SPLIT
    data = _vectors(_samples(spark, data_dir).where(F.col("target").isNotNull())).select(
        "sample_id", "features", F.col("target").alias("label"))
    train, test = M.split_by_id(data, "sample_id", weights, seed)
    train = train.persist()
    if _no_rows(train):
        train.unpersist()
        # nothing to learn from: test rows carry no prediction
        return test.select("sample_id", F.col("label").alias("target"), F.lit(None).cast("double").alias("prediction"))
    try:
        model = M.fit_linear_regression(train)
        train_rmse = model.summary.rootMeanSquaredError
        reloaded = M.save_and_reload_linear(model, f"{out}/model")
        scored = files.materialize(
            reloaded.transform(test).select("sample_id", F.col("label").alias("target"), "prediction"),
            f"{out}/scored")
        test_metrics = M.regression_metrics(scored, "target").first()
    finally:
        train.unpersist()
    _write_report(spark, f"{out}/report", {
        "test_mae": test_metrics["mae"], "train_rmse": train_rmse,
        "coefficients": list(reloaded.coefficients), "intercept": reloaded.intercept,
    })
    return scored


def logistic_regression_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unregularised logistic regression on standardised features (scaler
    fitted on training rows; 70/30 split, seed 11); test rows with the
    probability and predictions at 0.5 and at 0.3."""
    out = out_dir or new_run_dir(spark, "logistic_regression_job")
    weights, seed = LOGISTIC_SPLIT
    train, test = M.split_by_id(_vectors(_samples(spark, data_dir)), "sample_id", weights, seed)
    train = train.persist()
    if _no_rows(train):
        train.unpersist()
        none = F.lit(None).cast("int")
        return test.select("sample_id", "label", F.lit(None).cast("double").alias("probability"),
                           none.alias("prediction"), none.alias("prediction_03"))
    try:
        train_s = M.standard_scale(train, fit_on=train, out="std").withColumn("label", F.col("label").cast("double"))
        test_s = M.standard_scale(test, fit_on=train, out="std")
        model = M.stored_model(M.fit_logistic(train_s, features="std"), f"{out}/model")
        p = M.positive_probability()
        scored = model.transform(test_s).select(
            "sample_id", "label", p.alias("probability"),
            (p > 0.5).cast("int").alias("prediction"), (p > 0.3).cast("int").alias("prediction_03"))
        stored = files.materialize(scored, f"{out}/scored")
    finally:
        train.unpersist()
    acc = stored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("a"),
                     F.avg((F.col("label") == F.col("prediction_03")).cast("double")).alias("b")).first()
    _write_report(spark, f"{out}/report", {"accuracy_05": acc["a"], "accuracy_03": acc["b"]})
    return stored


def interaction_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test accuracy of logistic models on [f4, f5] and on [f4, f5, f4*f5]."""
    weights, seed = LOGISTIC_SPLIT
    s = _samples(spark, data_dir)
    a, b = F.get("features", 4), F.get("features", 5)
    data = s.select("sample_id", F.col("label").cast("double").alias("label"),
                    M.as_vector(F.array(a, b)).alias("plain"),
                    M.as_vector(M.interaction_features(a, b)).alias("expanded"))
    train, test = M.split_by_id(data, "sample_id", weights, seed)
    train = train.persist()
    rows = []
    if _no_rows(train) or _no_rows(test):
        train.unpersist()
        return spark.createDataFrame([("plain", None, None), ("expanded", None, None)],
                                     "model string, accuracy double, error double")
    try:
        models = new_run_dir(spark, "interaction_logistic_job")
        for name in ("plain", "expanded"):
            model = M.stored_model(M.fit_logistic(train, features=name), f"{models}/{name}")
            scored = model.transform(test).select("label", "prediction")
            acc = M.classification_accuracy(scored).first()
            rows.append((name, float(acc["accuracy"]), float(acc["error"])))
    finally:
        train.unpersist()
    return spark.createDataFrame(rows, "model string, accuracy double, error double")


def minmax_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on features min-max scaled with training-row
    bounds; test rows with the 0.5-threshold prediction."""
    weights, seed = LOGISTIC_SPLIT
    run = new_run_dir(spark, "minmax_logistic_job")
    train, test = M.split_by_id(_vectors(_samples(spark, data_dir)), "sample_id", weights, seed)
    train = train.persist()
    if _no_rows(train):
        train.unpersist()
        return test.select("sample_id", "label", F.lit(None).cast("int").alias("prediction"))
    try:
        train_s = M.minmax_scale(train, fit_on=train, out="mm").withColumn("label", F.col("label").cast("double"))
        test_s = M.minmax_scale(test, fit_on=train, out="mm")
        model = M.stored_model(M.fit_logistic(train_s, features="mm"), f"{run}/model")
        out = model.transform(test_s).select("sample_id", "label", F.col("prediction").cast("int").alias("prediction"))
        out = files.materialize(out, f"{run}/scored")
        right = out.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
        _write_report(spark, f"{run}/report", {"test_accuracy": right})
    finally:
        train.unpersist()
    return out


def threshold_report(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Train on labelled CSV lines, and count what thresholds of 10 to 90 percent catch and miss.

    Logistic regression on 70 % of the lines, by a hash of their content; the
    other lines are counted by prediction and label, all thresholds in one pass.
    Coefficients and intercept are written to ``report``.  Without lines to
    train on nothing is predicted 1.
    """
    out = out_dir or new_run_dir(spark, "threshold_report")
    weights, seed = LOGISTIC_SPLIT
    lines = files.read_labeled_csv(spark, csv_path, NUM_FEATURES + 1)
    lines = lines.withColumn("line", F.xxhash64(M.vector_to_array("features"), "label"))
    train, test = M.split_by_id(lines, "line", weights, seed)
    if _no_rows(train):
        scored = test.withColumn("p", F.lit(0.0))
    else:
        model = M.stored_model(M.fit_logistic(train), f"{out}/model")
        _write_report(spark, f"{out}/report", {"coefficients": list(model.coefficients), "intercept": model.intercept})
        scored = model.transform(test).withColumn("p", M.positive_probability())
    is_true, counts = F.col("label") == 1, []
    for percent in range(10, 100, 10):
        above = F.col("p") > percent / 100
        counts.append(F.struct(
            F.lit(percent).alias("threshold_pct"), F.count_if(above & is_true).alias("true_pos"), F.count_if(above & ~is_true).alias("false_pos"),
            F.count_if(~above & ~is_true).alias("true_neg"), F.count_if(~above & is_true).alias("false_neg"),
            F.avg((above == is_true).cast("double")).alias("accuracy")))
    return scored.agg(F.array(*counts).alias("rows")).select(F.inline("rows"))


def _tree_data(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    weights, seed = LOGISTIC_SPLIT
    s = _samples(spark, data_dir)
    data = s.select("sample_id", F.col("label").cast("double").alias("label"),
                    M.nominal_features(M.as_vector("features"), NUM_FEATURES, CATEGORY_ARITIES))
    return M.split_by_id(data, "sample_id", weights, seed)


def decision_tree_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Entropy tree (depth 3, 32 bins) with features 0-3 categorical; writes
    its rules and test error to ``report`` and returns test predictions."""
    out = out_dir or new_run_dir(spark, "decision_tree_job")
    train, test = _tree_data(spark, data_dir)
    if _no_rows(train):
        return test.select("sample_id", F.col("label").cast("int").alias("label"), F.lit(None).cast("int").alias("prediction"))
    model = M.stored_model(M.fit_decision_tree(train, seed=TREE_SEED), f"{out}/model")
    scored = files.materialize(
        model.transform(test).select("sample_id", F.col("label").cast("int").alias("label"),
                                     F.col("prediction").cast("int").alias("prediction")), f"{out}/scored")
    err = 1.0 - M.classification_accuracy(scored).first()["accuracy"]
    _write_report(spark, f"{out}/report", {"rules": model.toDebugString, "test_error": err})
    return scored


def random_forest_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Three-tree entropy forest (depth 5, every feature per split) with
    features 0-3 categorical; test predictions, test error in ``report``."""
    out = out_dir or new_run_dir(spark, "random_forest_job")
    train, test = _tree_data(spark, data_dir)
    if _no_rows(train):
        return test.select("sample_id", F.col("label").cast("int").alias("label"), F.lit(None).cast("int").alias("prediction"))
    model = M.stored_model(M.fit_random_forest(train, seed=TREE_SEED), f"{out}/model")
    scored = files.materialize(
        model.transform(test).select("sample_id", F.col("label").cast("int").alias("label"),
                                     F.col("prediction").cast("int").alias("prediction")), f"{out}/scored")
    err = 1.0 - M.classification_accuracy(scored).first()["accuracy"]
    _write_report(spark, f"{out}/report", {"test_error": err})
    return scored


def read_libsvm_samples(spark: SparkSession, path: str, num_features: int = NUM_FEATURES) -> DataFrame:
    """LIBSVM text read back as (label, features as a list of doubles)."""
    back = files.read_libsvm(spark, path, num_features)
    return back.select("label", M.vector_to_array("features").alias("features"))


SAMPLES_SQL = {
    "downsample_negatives": """
        SELECT * FROM samples WHERE label = 1
        UNION ALL (SELECT * FROM samples WHERE label = 0 ORDER BY sample_id LIMIT 1)""",
    "minmax_scaled_features": """
        WITH x AS (SELECT sample_id, unnest(features) AS v, generate_subscripts(features, 1) AS i FROM samples),
        b AS (SELECT i, min(v) AS lo, max(v) AS hi FROM x GROUP BY i)
        SELECT sample_id, list(CASE WHEN hi = lo THEN 0.5 ELSE (v - lo) / (hi - lo) END ORDER BY i) AS scaled
        FROM x JOIN b USING (i) GROUP BY sample_id""",
    "standard_scaled_features": """
        WITH x AS (SELECT sample_id, unnest(features) AS v, generate_subscripts(features, 1) AS i FROM samples),
        b AS (SELECT i, avg(v) AS m, stddev_samp(v) AS sd FROM x GROUP BY i)
        SELECT sample_id, list(CASE WHEN sd = 0 THEN 0.0 ELSE (v - m) / sd END ORDER BY i) AS scaled
        FROM x JOIN b USING (i) GROUP BY sample_id""",
    "interaction_features": """
        SELECT sample_id, label, [features[5], features[6], features[5] * features[6]] AS expanded FROM samples""",
    "sample_target_totals": "SELECT count(*) AS count, sum(target) AS sum FROM samples",
}
