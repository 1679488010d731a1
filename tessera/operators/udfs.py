"""Functions registered for use from SQL.

Scalar functions are registered as SQL-language functions, which Catalyst
inlines into the plan (whole-stage code generation, no Python).

Aggregates: Spark runs Python-defined aggregates once per group through
Arrow, which costs about a millisecond per group, and SQL-language functions
may not contain aggregates.  So a whole-number mean is expressed as the
classic aggregate triple with Spark's own buffers - ``sum`` and ``count``
(update and merge, combined map-side) - and a registered SQL function for
the final step.  A pandas aggregate over a plain column is available for SQL
users with few groups.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def ship_code_by_value() -> None:
    """Send this package's Python functions to executors by value.

    Python code that runs in tasks is pickled; by default functions of an
    importable module are sent as references, which fails on executors
    where the package is not installed.  By-value pickling ships the code
    itself with the task.
    """
    cloudpickle.register_pickle_by_value(sys.modules["tessera"])


def register_sql_function(spark: SparkSession, name: str, params: str, returns: str, body: str) -> None:
    """``CREATE OR REPLACE TEMPORARY FUNCTION name(params) RETURNS returns RETURN body``."""
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {returns} RETURN {body}")


def register_times_ten(spark: SparkSession, name: str = "times_ten") -> str:
    """Scalar example: multiply an int by ten; null stays null."""
    register_sql_function(spark, name, "x INT", "INT", "x * 10")
    return name


def register_truncated_mean(spark: SparkSession, name: str = "truncated_mean") -> str:
    """Final step of the whole-number mean: ``name(total, n)`` = total div n
    (truncated toward zero) widened to double; null when n is 0."""
    register_sql_function(spark, name, "total BIGINT, n BIGINT", "DOUBLE", "CAST(total DIV n AS DOUBLE)")
    return name


def _truncated_average(values: pd.Series) -> float | None:
    values = values.dropna()
    if values.empty:
        return None
    total, count = int(values.sum()), len(values)
    # integer quotient truncated toward zero, then widened to double
    quotient = abs(total) // count
    return float(quotient if total >= 0 else -quotient)


def register_truncated_average(spark: SparkSession, name: str = "truncated_avg") -> str:
    """Aggregate ``name(column)``: whole-number mean of the non-null values of a
    group, returned as a double (null when there are none)."""
    ship_code_by_value()
    spark.udf.register(name, F.pandas_udf(_truncated_average, "double"))
    return name
