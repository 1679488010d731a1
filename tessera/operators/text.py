"""Word counts, hashed term frequencies, TF-IDF and document clustering.

Counting is a built-in partial aggregation.  Term hashing uses
``pyspark.ml.feature.HashingTF`` (MurmurHash3 x86 32-bit, seed 42, on the
UTF-8 bytes, non-negative modulo the bucket count), so buckets agree with
the vectors the clustering model sees.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import text_tokens, words
from tessera.operators.ml import stored_model
from tessera.session import ensure_checkpoint_dir, new_run_dir

NUM_BUCKETS = 1000


def word_count(df: DataFrame, text: str, empties: str = "drop") -> DataFrame:
    """Occurrences of each space-separated token of every line: (word, count)."""
    tokens = df.select(F.explode(text_tokens(F.col(text), empties)).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def scaled_word_count(df: DataFrame, text: str, factor: int = 10, empties: str = "drop_trailing") -> DataFrame:
    """Word counts multiplied by ``factor``, each as a one-element list."""
    counts = word_count(df, text, empties)
    return counts.select("word", F.array((F.col("count") * factor).cast("bigint")).alias("counts"))


def tokenize_documents(df: DataFrame, id_col: str, text: str) -> DataFrame:
    """(id, words): lower-cased runs of letters and digits, in text order."""
    return df.select(id_col, words(F.col(text)).alias("words"))


# The storage layout of an ML vector (its SQL type); sparse vectors keep only
# their active indices and values.
VECTOR_LAYOUT = "v struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def active_entries(vec: Column, value_name: str) -> Column:
    """Array of (bucket, value) structs for the stored slots of a sparse
    vector, read from its storage layout (no dense expansion)."""
    layout = F.from_json(F.to_json(F.struct(vec.alias("v"))), VECTOR_LAYOUT)["v"]
    return F.arrays_zip(layout["indices"].alias("bucket"), layout["values"].alias(value_name))


def hashed_term_vectors(tokens: DataFrame, words_col: str = "words", num_features: int = NUM_BUCKETS,
                        out: str = "tf") -> DataFrame:
    """Add a sparse term-count vector over ``num_features`` hash buckets."""
    return HashingTF(numFeatures=num_features, inputCol=words_col, outputCol=out).transform(tokens)


def hashed_term_frequency(tokens: DataFrame, id_col: str, words_col: str = "words",
                          num_features: int = NUM_BUCKETS) -> DataFrame:
    """(id, bucket, count) for every bucket holding at least one token."""
    tf = hashed_term_vectors(tokens, words_col, num_features)
    entries = tf.select(id_col, F.explode(active_entries(F.col("tf"), "count")).alias("e"))
    return entries.select(id_col, F.col("e.bucket").cast("int").alias("bucket"), F.col("e.count").alias("count")) \
        .where(F.col("count") != 0)


def tf_idf(term_counts: DataFrame, id_col: str, num_docs: int | Column) -> DataFrame:
    """Weight ``(id, bucket, count)`` by ``ln((N + 1) / (df + 1))``, unnormalised.

    Document frequencies have one row per bucket - bounded by the bucket
    count - and are joined back.
    """
    dfreq = term_counts.groupBy("bucket").agg(F.count(F.lit(1)).alias("_df"))
    n = F.lit(num_docs) if isinstance(num_docs, int) else num_docs
    weighted = term_counts.join(dfreq, "bucket")
    idf = F.log((n + 1.0) / (F.col("_df") + 1.0))
    return weighted.select(id_col, "bucket", (F.col("count") * idf).alias("weight"))


def tf_idf_vectors(tokens: DataFrame, words_col: str = "words", num_features: int = NUM_BUCKETS) -> DataFrame:
    """Add ``features``: the TF-IDF vector of each document (ML IDF, same formula)."""
    tf = hashed_term_vectors(tokens, words_col, num_features)
    return IDF(inputCol="tf", outputCol="features").fit(tf).transform(tf)


def cluster_documents(vectors: DataFrame, id_col: str, k: int = 20, max_iter: int = 1000, seed: int = 7) -> DataFrame:
    """Euclidean k-means on ``features``; each document gets its nearest centre.

    The vectors are cached for the iterations and released afterwards.
    Tolerance 0 runs Lloyd's iterations until no centre moves, so every used
    centre is the mean of its documents and each document is nearest to its
    own centre.
    """
    cached = vectors.select(id_col, "features").persist()
    try:
        fitted = KMeans(k=k, maxIter=max_iter, tol=0.0, seed=seed, initMode="k-means||",
                        featuresCol="features", predictionCol="cluster").fit(cached)
        ensure_checkpoint_dir(vectors.sparkSession)
        model = stored_model(fitted, new_run_dir(vectors.sparkSession, "kmeans") + "/model")
        assigned = model.transform(cached).select(id_col, F.col("cluster").cast("int"))
        # store the assignment reliably before the cache is released
        assigned = assigned.checkpoint(eager=True)
    finally:
        cached.unpersist()
    return assigned


def word_buckets(words_df: DataFrame, word: str = "word", num_features: int = NUM_BUCKETS) -> DataFrame:
    """Add the hash bucket of each single word (as HashingTF assigns it)."""
    one = HashingTF(numFeatures=num_features, inputCol="_one", outputCol="_v").transform(
        words_df.withColumn("_one", F.array(F.col(word)))
    )
    bucket = F.get(active_entries(F.col("_v"), "n"), 0)["bucket"].cast("int")
    return one.withColumn("bucket", bucket).drop("_one", "_v")


def cluster_keywords(tokens: DataFrame, clusters: DataFrame, weights: DataFrame, id_col: str,
                     cluster: int, n: int = 30) -> DataFrame:
    """The n words of one cluster with the highest TF-IDF weight in any one
    of its documents; ties by word ascending.

    A word's weight in a document is its bucket's weight there; each word
    keeps its maximum over the cluster's documents.
    """
    members = clusters.where(F.col("cluster") == cluster).select(id_col)
    doc_words = tokens.join(members, id_col, "left_semi").select(id_col, F.explode("words").alias("word")).distinct()
    # each word is hashed where it stands - no join on the (skewed) word key
    scored = (
        word_buckets(doc_words)
        .join(weights, [id_col, "bucket"])
        .groupBy("word").agg(F.max("weight").alias("weight"))
    )
    return scored.orderBy(F.desc("weight"), F.asc("word")).limit(n).select(
        F.lit(cluster).cast("int").alias("cluster"), "word", "weight")
