"""Toxicity of whole texts, by a string kernel that sees through gaps and inserted characters."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import text_arrays as ta
from tessera.llm.tables import documents, stored
from tessera.operators.udfs import ship_code_by_value
from tessera.session import read_table

#: The kernel's features: three letters in order, the second and third so many
#: places after the first.  Each place that is skipped costs a factor of DECAY.
#: Subsequences from the head of a word differ from those inside it.
SUBSEQUENCES = ((1, 2), (1, 3), (2, 3), (1, 4), (2, 4), (3, 4))
DECAY = 0.6
#: Letters with a feature of their own; digits and signs that stand in for letters count as those.
LETTERS = "abcdefghijklmnopqrstuvwxyzàáâãäåæçèéêëìíîïñòóôõöøùúûüýÿßœ"
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "$": "s", "@": "a"}
BASE = 64
#: Bounds of what is fitted: labelled texts of each class, the length of a word, words of clean texts, landmarks.
TEXTS, CHARS, WORDS, LANDMARKS = 3000, 20_000, 40_000, 192
#: A word that this many toxic texts have in common is a witness from the start.
SEEN = 3


class Words(NamedTuple):
    """Letters of some texts as small numbers, the word that each place belongs to (or -1), the text of each word."""

    letters: np.ndarray
    word: np.ndarray
    text: np.ndarray


class Model(NamedTuple):
    weights: np.ndarray  # of each subsequence
    offset: float
    slope: float
    level: float


#: Without examples of both classes, every score is close to 0.
NOTHING = Model(np.zeros(2 * BASE**3, np.float32), -1.0, 1.0, -3.0)


def letter_table() -> np.ndarray:
    table = np.zeros(0x250, np.int32)
    for code in range(0x250):
        letter = chr(code).lower()
        letter = STAND_INS.get(letter, letter)
        table[code] = LETTERS.find(letter) + 1 if len(letter) == 1 else 0
    return table


def split_words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray) -> Words:
    """Words of each text; neighbouring words of one letter are one word."""
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    inside = (codes != 32) & ((codes < 9) | (codes > 13))
    starts, ends, text = ta.runs(inside, heads[offsets])
    single = ends - starts == 1
    new = np.ones(len(starts), bool)
    new[1:] = ~(single[1:] & single[:-1] & (text[1:] == text[:-1]))
    number = np.cumsum(new) - 1
    word = np.full(len(codes), -1, np.int64)
    word[inside] = np.repeat(number, ends - starts)
    return Words(table[np.minimum(codes, 0x24F)] * (codes < 0x250), word, text[new])


def subsequences(words: Words) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each kind of subsequence, the places where one starts, which one it is, and its weight."""
    letters, word = words.letters, words.word
    head = np.ones(len(word), np.int32)
    head[1:] = word[1:] != word[:-1]
    for second, third in SUBSEQUENCES:
        n = max(0, len(letters) - third)
        a, b, c = letters[:n], letters[second:n + second], letters[third:]
        at = np.flatnonzero((word[:n] == word[third:]) & (word[:n] >= 0) & (a > 0) & (b > 0) & (c > 0))
        yield at, ((head[at] * BASE + a[at]) * BASE + b[at]) * BASE + c[at], DECAY ** (third - 2)


def word_scores(words: Words, model: Model) -> np.ndarray:
    """The decision function of the support vector machine for each word."""
    total, norm = np.zeros(len(words.text)), np.full(len(words.text), 1e-9)
    for at, which, weight in subsequences(words):
        own = words.word[at]
        total += np.bincount(own, model.weights[which] * weight, len(total))
        norm += np.bincount(own, minlength=len(total)) * weight**2
    return total / np.sqrt(norm) + model.offset


def text_scores(words: Words, texts: int, model: Model) -> np.ndarray:
    """The highest word of each text, as a probability; texts without words get the lowest."""
    highest = np.full(texts, -2.0)
    np.maximum.at(highest, words.text, word_scores(words, model))
    return 1 / (1 + np.exp(-np.clip(model.slope * highest + model.level, -30, 30)))


def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's distinct words of at most ``CHARS`` characters; words with the same subsequences are of one kind."""
    table = letter_table()
    for batch in batches:
        for first, last, data, offsets in ta.slices(batch.column("text"), 1 << 20):
            words = split_words(data, offsets, table)
            kind = np.zeros(len(words.text), np.uint64)
            for at, which, weight in subsequences(words):
                np.add.at(kind, words.word[at], ta.mix(which.astype(np.uint64) * np.uint64(8) + np.uint64(weight * 7)))
            places = np.flatnonzero(words.word >= 0)
            number = np.arange(len(kind))
            starts = places[np.searchsorted(words.word[places], number)]
            ends = places[np.searchsorted(words.word[places], number, "right") - 1] + 1
            order = np.lexsort((kind, words.text))
            order = order[ends[order] - starts[order] <= CHARS]
            new = np.ones(len(order), bool)
            new[1:] = (np.diff(words.text[order]) != 0) | (kind[order][1:] != kind[order][:-1])
            order, text = order[new], data.tobytes().decode()
            rows = batch.slice(first, last - first).select(["doc_id", "toxic"]).take(pa.array(words.text[order]))
            spelled = pa.array([text[a:b] for a, b in zip(starts[order], ends[order])], pa.string())
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(kind[order].view(np.int64)), spelled], names=["doc_id", "toxic", "kind", "word"])


def fit(vocabulary: pa.Table, members: pa.Table) -> Model:
    """Learn which words make a text toxic from labels of whole texts.

    Every toxic text has a witness, the word that speaks most for its label: one
    that is typical of toxic texts, or, where a text has none, the word with the
    highest score so far.  A support vector machine separates the witnesses from words
    of clean texts.  It works on kernel values with landmark words (Nyström),
    and since these are sums over subsequences, so is the resulting function.

    ``vocabulary`` has the distinct words in the order of their kinds, and
    ``members`` the possible witnesses (kind) of each toxic text (doc_id).
    """
    kinds, typical = vocabulary["kind"].to_numpy(), vocabulary["typical"].to_numpy()
    clean, strong = (vocabulary[c].to_numpy() for c in ("clean", "strong"))
    owner, member = members["doc_id"].to_numpy(), np.searchsorted(kinds, members["kind"].to_numpy())

    # explicit features of the words
    rows, columns, values, seen = [], [], [], 0
    for _, last, data, offsets in ta.slices(vocabulary["word"].combine_chunks(), 1 << 18):
        words = split_words(data, offsets, letter_table())
        for at, which, weight in subsequences(words):
            rows.append((words.text[words.word[at]] + seen).astype(np.int32))
            columns.append(which)
            values.append(np.full(len(at), weight, np.float32))
        seen = last
    rows, columns, values = map(np.concatenate, (rows, columns, values))
    norm = np.sqrt(np.bincount(rows, values**2, len(kinds)) + 1e-9)
    values = (values / norm[rows]).astype(np.float32)

    best = np.argsort(-typical, kind="stable")[:LANDMARKS // 2]
    marks = np.unique(np.concatenate([best, np.flatnonzero(clean)[:LANDMARKS // 2]]))
    number = np.full(len(kinds), -1)
    number[marks] = np.arange(len(marks))
    known, column = np.unique(columns[number[rows] >= 0], return_inverse=True)
    table = np.zeros((len(known), len(marks)), np.float32)
    np.add.at(table, (column, number[rows[number[rows] >= 0]]), values[number[rows] >= 0])
    if not len(known):
        return NOTHING
    at = np.minimum(np.searchsorted(known, columns), len(known) - 1)
    hit = known[at] == columns
    kernel = np.zeros((len(kinds), len(marks)), np.float32)
    split = np.argsort(rows[hit], kind="stable")
    rows, at, values = rows[hit][split], at[hit][split], values[hit][split]
    for start in range(0, len(rows), 1 << 15):
        part = slice(start, start + (1 << 15))
        own, begin = np.unique(rows[part], return_index=True)
        kernel[own] += np.add.reduceat(table[at[part]] * values[part, None], begin, axis=0)
    power, vectors = np.linalg.eigh(kernel[marks].astype(float) + 1e-6 * np.eye(len(marks)))
    root = vectors / np.sqrt(np.maximum(power, 1e-3))
    features = np.ones((len(kinds), len(marks) + 1), np.float32)
    features[:, :-1] = kernel @ root.astype(np.float32)
    del kernel

    speaks = typical
    for turn in range(4):
        order = np.lexsort((-speaks[member], owner))
        witness = member[order][np.concatenate([[True], np.diff(owner[order]) != 0])] if len(owner) else member
        positive = np.zeros(len(kinds), bool)
        positive[witness] = True
        positive &= ~clean & (strong | (turn > 0))
        used = positive | clean
        weight = np.where(positive, max(1.0, clean.sum() / max(1, positive.sum()) / 20), 1.0)[used]
        solution = squared_hinge(features[used], np.where(positive, 1.0, -1.0)[used], weight)
        speaks = np.where(strong, 10 + typical, features @ solution.astype(np.float32))
    weights = np.zeros(2 * BASE**3, np.float32)
    weights[known] = table @ (root @ solution[:-1])
    return Model(weights, float(solution[-1]), 1.0, 0.0)


def squared_hinge(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """A linear support vector machine with squared hinge loss, by Newton steps."""
    solution = np.zeros(x.shape[1])
    inside = np.ones(len(y), bool)
    for _ in range(20):
        square, target = penalty * np.eye(x.shape[1]), np.zeros(x.shape[1])
        for start in range(0, len(y), 1 << 12):
            part = start + np.flatnonzero(inside[start:start + (1 << 12)])
            rows = x[part].astype(float)
            weighted = rows * weight[part, None]
            square += weighted.T @ rows
            target += weighted.T @ y[part]
        solution = np.linalg.solve(square, target)
        now = y * (x @ solution.astype(np.float32)) < 1
        if (now == inside).all():
            break
        inside = now
    return solution


def logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and level that turn scores into probabilities, both classes weighing the same."""
    design = np.stack([x, np.ones(len(x))], 1)
    weight = np.where(y, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    solution = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ solution, -30, 30)))
        slope = design.T @ (weight * (p - y)) + 0.05 * len(x) / 100 * solution
        curve = (design * (weight * p * (1 - p) + 1e-9)[:, None]).T @ design + 0.05 * len(x) / 100 * np.eye(2)
        solution -= np.linalg.solve(curve, slope)
    return float(solution[0]), float(solution[1])


def score_batches(model) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, fitted = letter_table(), Model(*model.value)
        for batch in batches:
            for first, last, data, offsets in ta.slices(batch.column("text"), 1 << 20):
                scores = text_scores(split_words(data, offsets, table), last - first, fitted)
                rows = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    return run


def held_out(doc_id: Column) -> Column:
    """The third of all ids whose labels are for testing only."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn(texts: DataFrame) -> Model:
    """Fit a model to distinct texts (doc_id, toxic, text).

    Words are split and counted in tasks.  The driver gets a sample of the clean
    texts' words, those that toxic texts have in common, and of toxic texts
    without any such word all that may have made them toxic.
    """
    texts_of = {r[0]: r[1] for r in texts.groupBy("toxic").count().collect()}
    if len(texts_of) < 2:
        return NOTHING
    words = stored(texts.mapInArrow(distinct_words, "doc_id long, toxic int, kind long, word string"), "text-words")
    toxic, clean = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    typical = (F.log((toxic + 0.1) / texts_of[1]) - F.log((clean + 0.5) / texts_of[0])) * F.sqrt(toxic)
    counted = words.groupBy("kind").agg(F.min("word").alias("word"), typical.alias("typical"), (clean > 0).alias("clean"), (toxic >= SEEN).alias("strong"))
    counted = stored(counted.withColumn("strong", F.col("strong") & (F.col("typical") > 0)), "word-counts")

    speaking = words.where("toxic = 1").select("doc_id", "kind").join(counted.where("typical > 0").select("kind", "strong"), "kind")
    strong = speaking.where("strong")
    members = strong.unionByName(speaking.join(strong.select("doc_id").distinct(), "doc_id", "left_anti")).select("doc_id", "kind")
    drawn = counted.where("clean").select("kind").orderBy("kind").limit(WORDS)  # kinds are hashes
    marks = counted.where("typical > 0").orderBy(F.desc("typical"), "kind").select("kind").limit(LANDMARKS // 2)
    wanted = members.select("kind").union(drawn).union(marks).union(counted.where("clean and typical > 0").select("kind")).distinct()
    vocabulary = counted.join(wanted, "kind", "left_semi").toArrow().sort_by("kind")
    if not len(vocabulary):
        return NOTHING
    model = fit(vocabulary, members.toArrow())

    scored = texts.mapInArrow(score_batches(texts.sparkSession.sparkContext.broadcast(tuple(model))), "doc_id long, score double")
    scored = scored.join(texts.select("doc_id", "toxic"), "doc_id").toArrow().sort_by("doc_id")
    score = scored["score"].to_numpy()
    slope, level = logistic(np.log(score / (1 - score)), scored["toxic"].to_numpy() == 1)
    return model._replace(slope=slope, level=level)


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every whole text between 0 and 1; higher is likelier toxic.

    ``labels`` has doc_id and toxic (0 or 1).  At most ``TEXTS`` labelled texts
    of each class, of any length and none of them held out, are learned from, except words
    of over ``CHARS`` characters, beside ``WORDS`` single words of clean
    texts; nothing but the text enters a score.  Null and
    empty texts get the lowest score.
    Without labels of both classes every score is close to 0.  Repeated rows
    score alike, other columns are ignored, an empty table gives no rows.
    """
    ship_code_by_value()
    spark = docs.sparkSession
    usable = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    drawn = [usable.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TEXTS) for c in (0, 1)]
    sample = docs.select("doc_id", F.col("text").cast("string").alias("text")).where("text is not null").join(F.broadcast(drawn[0].unionByName(drawn[1])), "doc_id")
    sample = sample.groupBy("text").agg(F.max_by("toxic", "doc_id").alias("toxic"))  # copies count once
    model = spark.sparkContext.broadcast(tuple(learn(stored(sample.select(F.xxhash64("text").alias("doc_id"), "toxic", "text"), "labelled-texts"))))

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    scored = rows.mapInArrow(score_batches(model), f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    return toxicity_scores(documents(spark, data_dir), read_table(spark, data_dir, "labels"))
