"""Quality rules whose thresholds follow each language and source."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text_arrays as ta
from tessera.llm.tables import documents, stored
from tessera.operators.udfs import ship_code_by_value

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_echoes")
#: Bytes of # * $ % & | < >
SYMBOLS = tuple(b"#*$%&|<>")
#: Bytes of ! and ?
MARKS = tuple(b"!?")
REPEAT_WIDTH = 8

#: What is judged: a share or rate of each text, and the least spread that a
#: group's values are taken to have, so that a group of near-constant values
#: does not reject a text for one stray character.
MEASURES = {
    "symbol_rate": ("n_symbols", "n_words", 0.02),
    "mark_rate": ("n_marks", "n_words", 0.02),
    "upper_share": ("n_upper", "word_chars", 0.02),
    "dup_line_share": ("n_dup_lines", "n_lines", 0.05),
    "echo_share": ("n_echoes", "n_words", 0.02),
}


def text_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words, symbols, repeated lines and repeated word windows of each text."""
    for batch in batches:
        for first, last, data, offsets in ta.slices(batch.column("text")):
            counts = _counts(data, offsets)
            rows = batch.slice(first, last - first)
            yield pa.RecordBatch.from_arrays(
                [rows.column(c) for c in ("doc_id", "lang", "source")] + [pa.array(counts[c], pa.int64()) for c in COUNTS],
                names=["doc_id", "lang", "source", *COUNTS],
            )


def _counts(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    texts = len(offsets) - 1
    inside = ta.not_space(data)
    digest = ta.RollingHash(data)
    starts, ends, owner = ta.runs(inside, offsets)
    seed = ta.mix(np.arange(texts, dtype=np.uint64) + np.uint64(1))  # equal content in two texts is not a repeat

    line_starts, line_ends, line_owner = ta.runs(data != 10, offsets)
    filled = np.concatenate([[0], np.cumsum(inside)])
    worded = filled[line_ends] > filled[line_starts]
    line_owner = line_owner[worded]
    lines = np.bincount(line_owner, minlength=texts)
    _, at = np.unique(digest(line_starts[worded], line_ends[worded]) ^ seed[line_owner], return_index=True)

    words = digest(starts, ends)
    echoes = owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])]  # words equal to the one before
    windows = ta.window_hashes(words, REPEAT_WIDTH)
    whole = owner[:len(windows)] == owner[REPEAT_WIDTH - 1:]
    keys = np.where(whole, windows ^ seed[owner[:len(windows)]], np.uint64(0))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = True
    found[order[:-1][same]] = True
    at_windows = np.flatnonzero(found & whole)
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, at_windows, 1)
    np.add.at(cover, at_windows + REPEAT_WIDTH, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    upper = (data >= 65) & (data <= 90)
    return {
        "n_words": np.bincount(owner, minlength=texts),
        "word_chars": ta.per_text(inside & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": ta.per_text(np.isin(data, SYMBOLS), offsets),
        "n_dup_lines": lines - np.bincount(line_owner[at], minlength=texts),
        "n_repeat_words": np.bincount(owner[repeated], minlength=texts),
        "n_lines": lines,
        "n_upper": ta.per_text(upper, offsets),
        "n_marks": ta.per_text(np.isin(data, MARKS), offsets),
        "n_echoes": np.bincount(echoes, minlength=texts),
    }


def quality_verdicts(docs: DataFrame, reach: float = 8.0, min_words: int = 20, max_repeat_percent: int = 30) -> DataFrame:
    """Judge every document by what is usual for its language and source.

    For each language and source, mergeable quantile sketches (built in every
    task, merged in the shuffle) give the median and upper quartile of each
    measure; a document fails when it lies more than ``reach`` spreads above
    the median.  Two rules hold everywhere: fewer than ``min_words`` words, or
    more than ``max_repeat_percent`` of the words in repeated windows, fail.

    A null text counts as empty and fails.  Null languages and sources form
    groups of their own.  Needs doc_id, text, lang and source; other columns
    are ignored, repeated rows are judged alike, an empty table gives no rows.
    """
    ship_code_by_value()
    rows = docs.select("doc_id", "text", "lang", "source")
    schema = f"{rows.select('doc_id', 'lang', 'source')._jdf.schema().toDDL()}, " + ", ".join(f"{c} long" for c in COUNTS)
    counts = stored(rows.mapInArrow(text_counts, schema), "text-counts")
    for name, (part, whole, _) in MEASURES.items():
        counts = counts.withColumn(name, F.coalesce(F.try_divide(part, whole), F.lit(0.0)))

    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    limits = counts.where(F.col("n_words") >= min_words).groupBy("lang", "source").agg(
        *(F.percentile_approx(name, [0.5, 0.75]).alias(f"{name}_q") for name in MEASURES))
    usual = F.lit(True)
    for name, (_, _, least) in MEASURES.items():
        middle, upper = F.col(f"{name}_q")[0], F.col(f"{name}_q")[1]
        usual &= F.col(name) <= middle + reach * F.greatest(upper - middle, F.lit(least))
    limits = limits.withColumnsRenamed({"lang": "_lang", "source": "_source"})
    own = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return counts.join(limits, own, "left").select(
        "doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & F.coalesce(usual, F.lit(True))).alias("kept"),
        "lang", "source", *MEASURES,
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts and the verdict of the adaptive quality rules for every document."""
    return quality_verdicts(documents(spark, data_dir))
