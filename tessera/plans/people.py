"""Jobs over people and their exam scores.

``members(member_id, name, age)`` has one row per member;
``exam_scores(member_id, class_id, score)`` may repeat rows, refer to
unknown members and hold null scores.  Classes are skewed, so per-class
results are built from partial aggregates rather than whole-class windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.text import mask_text
from tessera.operators import aggregates as A
from tessera.operators import windows as W
from tessera.operators.relational import cogroup
from tessera.operators.topn import smallest_list_per_key, smallest_per_key
from tessera.operators.udfs import register_times_ten, register_truncated_average, register_truncated_mean
from tessera.session import new_run_dir, read_table


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members")


def _scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "exam_scores")


def score_band(score: Column, default: str = "cha") -> Column:
    """'good' for 90..100, 'you' for 80..89, otherwise ``default`` (null and >100 too)."""
    return F.when((score >= 90) & (score <= 100), "good").when((score >= 80) & (score < 90), "you").otherwise(default)


# ------------------------------------------------------------- set operations


def member_id_union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Member ids of members followed by those of exam scores, duplicates kept."""
    return _members(spark, data_dir).select("member_id").unionByName(_scores(spark, data_dir).select("member_id"))


def _scored_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct member ids of exam scores; de-duplicated map-side first, so a
    member with many score rows ships one row per task to the join."""
    return _scores(spark, data_dir).select("member_id").distinct()


def member_id_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct member ids present in both tables (INTERSECT semantics)."""
    ids = _members(spark, data_dir).select("member_id").distinct()
    return ids.join(_scored_ids(spark, data_dir), "member_id", "left_semi")


def members_without_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Members whose id never appears in exam scores (anti join; left
    duplicates would be kept)."""
    return _members(spark, data_dir).join(_scored_ids(spark, data_dir), "member_id", "left_anti")


def member_score_cogroup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per member id on either side: sorted names and ascending scores."""
    return cogroup(
        _members(spark, data_dir), _scores(spark, data_dir), "member_id", "name", "score",
        left_name="names", right_name="scores",
    )


def derived_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """(member, class) of every score row joined to that member's scores
    above 10, keeping scores above 60, reported as score + 100."""
    s = _scores(spark, data_dir)
    left = s.select("member_id", "class_id")
    right = s.where(F.col("score") > 10).select("member_id", "score")
    joined = left.join(right, "member_id").where(F.col("score") > 60)
    return joined.select("member_id", "class_id", (F.col("score") + 100).alias("boosted"))


# ------------------------------------------------------------ per-class results


def class_count_per_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every score row plus the non-null score count of its class."""
    return W.partition_count(_scores(spark, data_dir), ["class_id"], "score", "num")


def class_score_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank by descending score within each class; ties share, gaps follow."""
    return W.rank_desc(_scores(spark, data_dir), ["class_id"], "score", "rank")


def class_score_row_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive numbers per class by descending score, then member id."""
    return W.row_number_by_ranges(
        _scores(spark, data_dir), ["class_id"], [F.desc_nulls_last("score"), F.asc("member_id")], "number"
    )


def class_score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, max, min and count of non-null scores per class."""
    return A.keyed_stats(_scores(spark, data_dir), "class_id", "score")


def class_truncated_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-number mean score per class, truncated toward zero."""
    return A.keyed_average(_scores(spark, data_dir), "class_id", "score", truncate=True, name="avg")


def class_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per class and score, and how many of the class score that or less."""
    counts = _scores(spark, data_dir).where(F.col("score").isNotNull()).groupBy("class_id", "score").agg(F.count(F.lit(1)).alias("num"))
    # one row per distinct score of a class is left for the running sum
    up_to = Window.partitionBy("class_id").orderBy("score").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return counts.withColumn("up_to", F.sum("num").over(up_to))


def class_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null scores per class."""
    return A.group_count(_scores(spark, data_dir), "class_id", "score", "num")


def two_smallest_scores_per_class(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The n smallest non-null scores of each class, one row each."""
    return smallest_per_key(_scores(spark, data_dir), "class_id", "score", n)


def two_smallest_score_list(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The n smallest non-null scores of each class as one ascending list."""
    return smallest_list_per_key(_scores(spark, data_dir), "class_id", "score", n, "scores")


# ---------------------------------------------------------- scalar rewrites


def score_band_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each score row labelled good, you or cha."""
    s = _scores(spark, data_dir)
    return s.select("member_id", "class_id", "score", score_band(F.col("score")).alias("ox"))


def band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per band, with 'bad' as the default band."""
    return _scores(spark, data_dir).groupBy(score_band(F.col("score"), "bad").alias("ox")).count()


def explode_tagged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two rows per non-null score: a class tag (AA for class 1) and the score text."""
    s = _scores(spark, data_dir).where(F.col("score").isNotNull())
    tag = F.when(F.col("class_id") == 1, "AA").otherwise("BB")
    return s.select("member_id", F.explode(F.array(tag, F.col("score").cast("string"))).alias("ox"))


def score_times_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores through a registered SQL function multiplying by ten."""
    fn = register_times_ten(spark)
    return _scores(spark, data_dir).select("member_id", "class_id", "score", F.call_function(fn, F.col("score")).alias("ox"))


def member_average_udaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-number mean score per member through registered functions.

    Registers the SQL finishing function ``truncated_mean`` (and the pandas
    aggregate ``truncated_avg`` for small SQL queries), then answers
    ``SELECT member_id, truncated_mean(sum(score), count(score))``: the sum
    and count buffers are Spark's own, combined map-side, so the division
    happens on whole numbers once per member and no row goes to Python.
    """
    finish = register_truncated_mean(spark)
    register_truncated_average(spark)
    scores = _scores(spark, data_dir)
    return scores.groupBy("member_id").agg(
        F.call_function(finish, F.sum("score").cast("bigint"), F.count("score")).alias("avg_score"))


def masked_member_names(spark: SparkSession, data_dir: str, suffix: str = "xxxx") -> DataFrame:
    """First character of each name followed by a fixed suffix."""
    return _members(spark, data_dir).select("member_id", mask_text(F.col("name"), suffix).alias("masked"))


def parity_score_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per score, tagged A (even) or B (odd)."""
    counts = _scores(spark, data_dir).where(F.col("score").isNotNull()).groupBy("score").agg(F.count(F.lit(1)).alias("num"))
    return counts.select(F.when(F.col("score") % 2 == 0, "A").otherwise("B").alias("tag"), "score", "num")


def observed_weight_metrics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count, sum and mean of a weight (1 for even scores, 100 for odd),
    gathered as observations while the weighted rows are written once."""
    out = out_dir or new_run_dir(spark, "observed_weight_metrics")
    s = _scores(spark, data_dir).where(F.col("score").isNotNull())
    weighted = s.withColumn("weight", F.when(F.col("score") % 2 == 0, 1).otherwise(100).cast("bigint"))
    observed, obs = A.observe_metrics(
        weighted, "weights",
        [F.count(F.lit(1)).alias("count"), F.sum("weight").alias("sum"), F.avg("weight").alias("avg")],
    )
    observed.write.mode("overwrite").parquet(f"{out}/rows")
    m = obs.get
    return spark.createDataFrame([(m["count"], m["sum"], m["avg"])], "count bigint, sum bigint, avg double")


# ---------------------------------------------------------------- SQL results

SET_SQL = {
    "member_id_union_all": "SELECT member_id FROM members UNION ALL SELECT member_id FROM exam_scores",
    "member_id_intersect": "SELECT member_id FROM members INTERSECT SELECT member_id FROM exam_scores",
    "members_without_scores": """
        SELECT m.* FROM members m WHERE NOT EXISTS (SELECT 1 FROM exam_scores s WHERE s.member_id = m.member_id)""",
    "member_score_cogroup": """
        WITH ids AS (SELECT member_id FROM members UNION SELECT member_id FROM exam_scores)
        SELECT ids.member_id,
          coalesce((SELECT list(name ORDER BY name) FROM members m WHERE m.member_id = ids.member_id AND name IS NOT NULL), [])::VARCHAR[] AS names,
          coalesce((SELECT list(score ORDER BY score) FROM exam_scores s WHERE s.member_id = ids.member_id AND score IS NOT NULL), [])::INTEGER[] AS scores
        FROM ids""",
    "derived_self_join": """
        SELECT l.member_id, l.class_id, r.score + 100 AS boosted
        FROM exam_scores l JOIN (SELECT member_id, score FROM exam_scores WHERE score > 10) r USING (member_id)
        WHERE r.score > 60""",
}

CLASS_SQL = {
    "class_count_per_row": """
        SELECT member_id, class_id, score, count(score) OVER (PARTITION BY class_id) AS num FROM exam_scores""",
    "class_score_rank": """
        SELECT member_id, class_id, score,
               CAST(rank() OVER (PARTITION BY class_id ORDER BY score DESC NULLS LAST) AS INTEGER) AS rank
        FROM exam_scores""",
    "class_score_row_number": """
        SELECT member_id, class_id, score,
               CAST(row_number() OVER (PARTITION BY class_id ORDER BY score DESC NULLS LAST, member_id) AS INTEGER) AS number
        FROM exam_scores""",
    "class_score_stats": """
        SELECT class_id, CAST(sum(score) AS BIGINT) AS sum, max(score) AS max, min(score) AS min, count(score) AS count
        FROM exam_scores GROUP BY class_id""",
    "class_truncated_average": """
        SELECT class_id, CAST(CAST(trunc(sum(score) / count(score)) AS BIGINT) AS BIGINT) AS avg
        FROM exam_scores GROUP BY class_id""",
    "class_score_distribution": """
        SELECT class_id, score, count(*) AS num,
               CAST(sum(count(*)) OVER (PARTITION BY class_id ORDER BY score) AS BIGINT) AS up_to
        FROM exam_scores WHERE score IS NOT NULL GROUP BY class_id, score""",
    "class_score_counts": "SELECT class_id, count(score) AS num FROM exam_scores GROUP BY class_id",
    "two_smallest_scores_per_class": """
        SELECT class_id, score FROM exam_scores WHERE score IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY class_id ORDER BY score) <= 2""",
    "two_smallest_score_list": """
        SELECT class_id, list(score ORDER BY score) AS scores FROM (
          SELECT class_id, score FROM exam_scores WHERE score IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY class_id ORDER BY score) <= 2) GROUP BY class_id""",
}

SCALAR_SQL = {
    "score_band": """
        SELECT member_id, class_id, score,
          CASE WHEN score BETWEEN 90 AND 100 THEN 'good' WHEN score >= 80 AND score < 90 THEN 'you' ELSE 'cha' END AS ox
        FROM exam_scores""",
    "band_counts": """
        SELECT CASE WHEN score BETWEEN 90 AND 100 THEN 'good' WHEN score >= 80 AND score < 90 THEN 'you' ELSE 'bad' END AS ox,
               count(*) AS count
        FROM exam_scores GROUP BY 1""",
    "explode_tagged_scores": """
        SELECT member_id, CASE WHEN class_id = 1 THEN 'AA' ELSE 'BB' END AS ox FROM exam_scores WHERE score IS NOT NULL
        UNION ALL SELECT member_id, CAST(score AS VARCHAR) FROM exam_scores WHERE score IS NOT NULL""",
    "score_times_ten": "SELECT member_id, class_id, score, score * 10 AS ox FROM exam_scores",
    "member_average_udaf": """
        SELECT member_id, CAST(trunc(sum(score) / count(score)) AS DOUBLE) AS avg_score
        FROM exam_scores GROUP BY member_id""",
    "masked_member_names": "SELECT member_id, substring(name, 1, 1) || 'xxxx' AS masked FROM members",
    "parity_score_counts": """
        SELECT CASE WHEN score % 2 = 0 THEN 'A' ELSE 'B' END AS tag, score, count(*) AS num
        FROM exam_scores WHERE score IS NOT NULL GROUP BY score""",
    "observed_weight_metrics": """
        SELECT count(*) AS count, CAST(sum(CASE WHEN score % 2 = 0 THEN 1 ELSE 100 END) AS BIGINT) AS sum,
               avg(CASE WHEN score % 2 = 0 THEN 1 ELSE 100 END) AS avg
        FROM exam_scores WHERE score IS NOT NULL""",
}
