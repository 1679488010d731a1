"""Jobs over short social posts ``posts(post_id, text)``: word counts,
frequent texts, tokens, hashed term frequencies, TF-IDF and clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import text as T
from tessera.operators.relational import keep_most_frequent
from tessera.operators.similar import BLOCK, ORDERS, most_similar
from tessera.operators.topn import top_n_per_group
from tessera.session import new_run_dir, read_table
from tessera.sources import files

CLUSTERS = 20
CLUSTER_SEED = 7


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "posts")


def word_count_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count every space-separated word of every line of all posts and write
    ``word<TAB>count`` lines (replacing earlier output); returns the counts
    read back from those lines."""
    out = out_dir or new_run_dir(spark, "word_count_report")
    counts = T.word_count(_posts(spark, data_dir), "text", empties="drop")
    files.write_kv_text(counts, f"{out}/text", "word", "count")
    back = files.read_kv_text(spark, f"{out}/text", "word", "count")
    return back.select("word", F.col("count").cast("bigint"))


def scaled_word_count(spark: SparkSession, data_dir: str, factor: int = 10) -> DataFrame:
    """Word counts (keeping inner empty tokens) times ten, as one-element lists."""
    return T.scaled_word_count(_posts(spark, data_dir), "text", factor, empties="drop_trailing")


def frequent_post_texts(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """Every post whose whole text is among the k most frequent texts."""
    return keep_most_frequent(_posts(spark, data_dir), "text", k)


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's lower-cased words of letters and digits, in order."""
    return T.tokenize_documents(_posts(spark, data_dir), "post_id", "text")


def hashed_term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw term counts of each post in 1,000 hash buckets."""
    return T.hashed_term_frequency(post_tokens(spark, data_dir), "post_id")


def tf_idf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashed term counts weighted by inverse document frequency."""
    posts = _posts(spark, data_dir)
    n = posts.count()
    return T.tf_idf(hashed_term_frequency(spark, data_dir), "post_id", n)


def post_clusters(spark: SparkSession, data_dir: str, k: int = CLUSTERS) -> DataFrame:
    """k-means (k = 20) on the posts' TF-IDF vectors: (post_id, cluster)."""
    tokens = post_tokens(spark, data_dir)
    if tokens.isEmpty():
        return tokens.select("post_id", F.lit(None).cast("int").alias("cluster"))
    vectors = T.tf_idf_vectors(tokens)
    return T.cluster_documents(vectors, "post_id", k=k, seed=CLUSTER_SEED)


def cluster_keywords(spark: SparkSession, data_dir: str, cluster: int = 2, n: int = 30) -> DataFrame:
    """The 30 words of cluster 2 with the highest TF-IDF weight in any one post."""
    tokens = post_tokens(spark, data_dir)
    clusters = post_clusters(spark, data_dir)
    weights = tf_idf_weights(spark, data_dir)
    return T.cluster_keywords(tokens, clusters, weights, "post_id", cluster, n)


def post_recommendations(spark: SparkSession, data_dir: str, top: int = 5, orders: int = ORDERS, block: int = BLOCK) -> DataFrame:
    """For every post the five other posts most like it in wording.

    Texts are compared, not posts: a text that many posts repeat is one row of
    the search, and its first posts stand for it in the result.
    """
    posts = _posts(spark, data_dir)
    first = top_n_per_group(posts, ["text"], [F.asc("post_id")], top).groupBy("text").agg(F.array_sort(F.collect_list("post_id")).alias("posts"))
    texts = first.select(F.get("posts", 0).alias("id"), "text", "posts")
    if texts.isEmpty():
        return posts.select("post_id", F.col("post_id").alias("similar_id"), F.lit(0).alias("place"), F.lit(0.0).alias("similarity"))
    vectors = T.tf_idf_vectors(post_tokens(spark, data_dir)).select(F.col("post_id").alias("id"), T.active_entries(F.col("features"), "weight").alias("entries"))
    vectors = files.materialize(vectors.join(texts.select("id"), "id", "left_semi"), new_run_dir(spark, "post_vectors"))
    similar = most_similar(vectors, T.NUM_BUCKETS, top, orders, block)
    named = similar.join(texts.select(F.col("id").alias("other"), "posts"), "other").select("id", "similarity", F.explode("posts").alias("similar_id"))
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.desc("similarity"), "similar_id"))
    best = named.withColumn("place", place).where(F.col("place") <= top)
    return posts.join(texts.select("id", "text"), "text").join(best, "id").select("post_id", "similar_id", "place", "similarity")


WORD_COUNT_SQL = r"""
WITH toks AS (SELECT unnest(regexp_split_to_array(text, '[ \n]')) AS word FROM posts WHERE text IS NOT NULL)
SELECT word, count(*) AS count FROM toks WHERE word <> '' GROUP BY word
"""

FREQUENT_POST_TEXTS_SQL = """
WITH top AS (SELECT text FROM posts WHERE text IS NOT NULL GROUP BY text ORDER BY count(*) DESC, text LIMIT 2)
SELECT post_id, text FROM posts WHERE text IN (SELECT text FROM top)
"""


def stream_first_tokens(spark: SparkSession, lines_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stateless stream over a folder of text lines: the first two
    space-separated tokens of each line (second is null when missing)."""
    from tessera.streaming.sinks import run_append
    from tessera.streaming.sources import stream_lines

    out = out_dir or new_run_dir(spark, "stream_first_tokens")
    tokens = F.split(F.col("value"), " ", -1)
    pairs = stream_lines(spark, lines_dir).select(F.get(tokens, 0).alias("first"), F.get(tokens, 1).alias("second"))
    run_append(pairs, f"{out}/pairs", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/pairs")
