"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that it
keeps, with all their columns; the last returns the packed pieces.  ``run``
applies them to the ``documents`` table and writes what each stage returns to
shared storage, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.exact_duplicates import exact_duplicates, normalised, sha256
from tessera.llm.mixing import mixed_sample
from tessera.llm.near_duplicates import first_of_groups
from tessera.llm.packing import packed_sequences
from tessera.llm.quality import quality_verdicts
from tessera.llm.tables import documents, stored


def keep(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The documents whose id is among the chosen rows; null is an id like any other.

    Different texts under one id stay together.
    """
    ids = chosen.select(F.col("doc_id").alias("chosen_id"))
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["chosen_id"]), "left_semi")


def row_key(text_hash: Column) -> Column:
    """Tells rows apart by id and text, where ids are missing or repeat."""
    return F.concat_ws(":", F.col("doc_id"), text_hash)


def pass_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each text is judged for itself, also where ids are missing or repeat."""
    key = row_key(sha256(F.coalesce("text", F.lit(""))))
    kept = quality_verdicts(docs.withColumn("doc_id", key)).where("kept").select(F.col("doc_id").alias("key"))
    return docs.select(F.struct("*").alias("doc"), key.alias("key")).join(kept, "key", "left_semi").select("doc.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each text stays, also of rows that repeat an id."""
    kept = exact_duplicates(docs).where("kept").select(row_key(F.col("text_sha256")).alias("key"))
    rows = docs.select(F.struct("*").alias("doc"), row_key(sha256(normalised(F.col("text")))).alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies stays, the one with the smallest id.

    Rows are told apart by id and text, where ids are missing or repeat.
    """
    kept = first_of_groups(docs).select(row_key(F.col("text_key")).alias("key"))
    rows = docs.select(F.struct("*").alias("doc"), row_key(F.xxhash64(F.coalesce("text", F.lit("")))).alias("key"))
    return rows.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return keep(docs, mixed_sample(docs).where("selected"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packed_sequences(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", pass_quality_rules),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed training sequences of all documents that pass every stage."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
