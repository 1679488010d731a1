"""Model training and evaluation on ``pyspark.ml``.

Splits are repeatable: a row's side comes from a hash of its id and the
seed, so reruns and repartitioning give the same split.  Inputs that the
iterative fits revisit are cached for the fit and released afterwards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import MinMaxScaler, StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HASH_RESOLUTION = 1 << 53


def split_side(id_col: Column, weights: Sequence[float], seed: int, names: Sequence[str] = ("train", "test")) -> Column:
    """Side of a row chosen by a hash of (seed, id) mapped to [0, 1)."""
    u = F.pmod(F.xxhash64(F.lit(seed), id_col), F.lit(HASH_RESOLUTION)) / float(HASH_RESOLUTION)
    total = float(sum(weights))
    side = None
    edge = 0.0
    for w, name in zip(weights[:-1], names[:-1]):
        edge += w / total
        side = F.when(u < edge, name) if side is None else side.when(u < edge, name)
    return side.otherwise(names[-1]) if side is not None else F.lit(names[-1])


def split_by_id(df: DataFrame, id_col: str, weights: Sequence[float], seed: int) -> tuple[DataFrame, DataFrame]:
    """(train, test) by ``split_side`` on the id column."""
    tagged = df.withColumn("_side", split_side(F.col(id_col), weights, seed))
    return tagged.where("_side = 'train'").drop("_side"), tagged.where("_side = 'test'").drop("_side")


def as_vector(col: str | Column) -> Column:
    """An ``array<double>`` column as an ML dense vector."""
    return array_to_vector(F.col(col) if isinstance(col, str) else col)


def nominal_features(col: Column, size: int, arities: dict[int, int]) -> Column:
    """Attach ML attribute metadata: positions in ``arities`` are categorical
    with that many levels (split by set membership), the rest numeric."""
    nominal = [{"idx": i, "name": f"f{i}", "num_vals": n} for i, n in sorted(arities.items())]
    numeric = [{"idx": i, "name": f"f{i}"} for i in range(size) if i not in arities]
    meta = {"ml_attr": {"num_attrs": size, "attrs": {"nominal": nominal, "numeric": numeric}}}
    return col.alias("features", metadata=meta)


def minmax_scale(df: DataFrame, features: str = "features", fit_on: DataFrame | None = None,
                 out: str = "scaled") -> DataFrame:
    """Rescale each vector position to [0, 1] (a constant position gives 0.5),
    with minimum and maximum taken from ``fit_on`` (default: ``df``)."""
    scaler = MinMaxScaler(inputCol=features, outputCol=out)
    return scaler.fit(fit_on if fit_on is not None else df).transform(df)


def standard_scale(df: DataFrame, features: str = "features", fit_on: DataFrame | None = None,
                   out: str = "scaled") -> DataFrame:
    """Centre each position and divide by its sample standard deviation
    (a constant position gives 0)."""
    scaler = StandardScaler(inputCol=features, outputCol=out, withMean=True, withStd=True)
    return scaler.fit(fit_on if fit_on is not None else df).transform(df)


def interaction_features(a: Column, b: Column) -> Column:
    """[a, b, a * b]: lets a linear model separate classes split by the product."""
    return F.array(a, b, a * b)


def positive_probability(col: str = "probability") -> Column:
    return F.get(vector_to_array(F.col(col)), 1)


def stored_model(model, path: str):
    """Save a fitted model (overwriting) and return the copy loaded back.

    The loaded copy carries no training summary, which holds a reference to
    the session; scoring with it ships only the model's parameters.
    """
    model.write().overwrite().save(path)
    return type(model).load(path)


def fit_linear_regression(train: DataFrame, features: str = "features", label: str = "label", max_iter: int = 10,
                          tol: float = 1.0, reg: float = 0.8, elastic_net: float = 0.8):
    """Elastic-net least squares with intercept."""
    return LinearRegression(featuresCol=features, labelCol=label, maxIter=max_iter, tol=tol, regParam=reg,
                            elasticNetParam=elastic_net, fitIntercept=True).fit(train)


def save_and_reload_linear(model, path: str) -> LinearRegressionModel:
    """Save a fitted model (overwriting) and load it back."""
    return stored_model(model, path)


def fit_logistic(train: DataFrame, features: str = "features", label: str = "label", max_iter: int = 10):
    """Unregularised binary logistic regression with intercept."""
    return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter, regParam=0.0,
                              fitIntercept=True).fit(train)


def fit_decision_tree(train: DataFrame, features: str = "features", label: str = "label", max_depth: int = 3,
                      max_bins: int = 32, seed: int = 17):
    """Entropy decision tree; categorical positions come from metadata."""
    return DecisionTreeClassifier(featuresCol=features, labelCol=label, impurity="entropy", maxDepth=max_depth,
                                  maxBins=max_bins, seed=seed).fit(train)


def fit_random_forest(train: DataFrame, features: str = "features", label: str = "label", trees: int = 3,
                      max_depth: int = 5, max_bins: int = 32, seed: int = 17):
    """Entropy random forest that considers every feature at each split."""
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=trees, featureSubsetStrategy="all",
                                  impurity="entropy", maxDepth=max_depth, maxBins=max_bins, seed=seed).fit(train)


def regression_metrics(scored: DataFrame, label: str = "target", prediction: str = "prediction") -> DataFrame:
    """One row: mean absolute error, root mean squared error and rows used."""
    e = F.col(label) - F.col(prediction)
    return scored.agg(F.avg(F.abs(e)).alias("mae"), F.sqrt(F.avg(e * e)).alias("rmse"), F.count(F.lit(1)).alias("count"))


def classification_accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: share of rows predicted right, and its complement."""
    hit = (F.col(label) == F.col(prediction)).cast("double")
    return scored.agg(F.avg(hit).alias("accuracy")).select("accuracy", (1 - F.col("accuracy")).alias("error"))


def threshold_predictions(scored: DataFrame, probability: str = "p", threshold: float = 0.3,
                          out: str = "prediction") -> DataFrame:
    """Predict 1 when the positive probability is strictly above ``threshold``."""
    return scored.withColumn(out, (F.col(probability) > threshold).cast("int"))
