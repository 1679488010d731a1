"""Personal data in whole texts: fixed patterns, and a random field that links repeated tokens."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import documents, stored
from tessera.operators.topn import top_n_per_group
from tessera.operators.udfs import ship_code_by_value

#: Kinds of spans in their order; the first four have fixed patterns.
KINDS = ("email", "ip", "card", "phone", "secret")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# a run of digits is tried once, from its start: the other starts in it give nothing new
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

#: Tokens that the field labels; all others are plain text.
TOKEN = re.compile(r"(?<!\S)(?=\S*[0-9@])\S+")
#: What surely names a secret; other tokens learn from these.
NAMED = re.compile(r"(?:password|passwd|pwd|secret|token|api_?key)\s*[=:]\s*[\"']?$", re.I)
ACCESS_KEY = re.compile(r"AKIA[0-9A-Z]{16}")
#: What may stand before and after the value in a token.
OPENING = re.compile(r"(?:[A-Za-z_]+[=:])?[\"'(\[]*")
CLOSING = "\"')],;:.!?#*$%&|"

#: Shorter values that are named as secrets may return by chance.
REPEATED = 8
FEATURES = 1024
#: Tokens of each label that the weights of features are fitted on.
SAMPLE = 10_000
ROUNDS = 12
#: A span is added when the field is this sure.
SURE = 0.9


def luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of each match, leftmost first and without overlaps within a kind."""
    found = []
    last = 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > last and text[start - 1] in LOCAL:
            start -= 1
        if start < match.start():
            found.append((start, 0, match.end()))
            last = match.end()
    for match in ADDRESS.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match.group().split("."))):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = re.sub("[ -]", "", match.group())
        if 12 <= len(digits) <= 19 and luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", match.group())) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def token_nodes(text: str, spans: list[tuple[int, int, int]]) -> list[tuple]:
    """The tokens to label: place of the value, what it is equal to, features, likely label, and whether it follows the last one.

    Labels for learning are the kinds of the patterns, of named secrets and of
    what repeats them in the text; 0 is plain text.
    """
    nodes, at, last = [], 0, -2
    for match in TOKEN.finditer(text):
        token = match.group()
        opening = OPENING.match(token).end()
        form = token[opening:].rstrip(CLOSING)
        if not form:
            continue
        start = match.start() + opening
        end = start + len(form)
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        before = text[max(0, start - 24):start]
        label = spans[at][1] + 1 if at < len(spans) and spans[at][0] < end else 5 if NAMED.search(before) or ACCESS_KEY.fullmatch(form) else 0
        shape = re.sub(r"[a-z]+", "a", re.sub(r"[A-Z]+", "A", re.sub(r"[0-9]+", "9", form[:200])))
        kinds = "".join(k for k, p in (("x", r"[0-9a-f]+"), ("X", r"[0-9A-Z]+"), ("9", r"[0-9]+"), ("@", r".*@.*"), (".", r".*\..*")) if re.fullmatch(p, form[:200]))
        context = re.findall(r"[^\W\d_]+|[=:+]", before.lower())[-2:]
        features = {f"s{shape[:12]}", f"k{kinds}", f"n{min(len(form), 40)}", f"k{kinds}n{len(form) // 4}", f"h{form[:4]}", "b", *(f"c{c}" for c in context)}
        key = zlib.crc32(re.sub(r"[\W_]", "", form).lower().encode())
        nodes.append((start, end, key, sorted({zlib.crc32(f.encode()) % FEATURES for f in features}), label, match.start() - last <= 1))
        last = match.end()
    named = {n[2] for n in nodes if n[4] == 5 and n[1] - n[0] >= REPEATED}
    return [(*n[:4], 5, n[5]) if not n[4] and n[2] in named else n for n in nodes]


NODE = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("key", pa.int64()), ("features", pa.list_(pa.int32())), ("label", pa.int32()), ("follows", pa.bool_())])


def find_patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pattern matches of each text, and its tokens for the field."""
    some = re.compile("[0-9@]")
    for batch in batches:
        counts, spans, nodes = [], [], []
        for text in batch.column("text"):
            text = text.as_py() or ""
            found = pattern_spans(text) if some.search(text) else []
            counts.append([sum(kind == k for _, kind, _ in found) for k in range(4)])
            spans.append(joined(found))
            nodes.append([dict(zip(NODE.names, n)) for n in token_nodes(text, found)] if some.search(text) else [])
        columns = list(zip(*counts)) or [()] * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in columns), pa.array(spans, pa.string()), pa.array(nodes, pa.list_(NODE))],
            names=["doc_id", *(f"n_{k}" for k in KINDS[:4]), "base", "nodes"])


def edges(texts: list[list[dict]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of neighbouring tokens, and pairs of equal tokens: each with its next occurrence."""
    chain, skip, number = [], [], 0
    for nodes in texts:
        seen: dict[int, int] = {}
        for node in nodes:
            if node["follows"] and number:
                chain.append((number - 1, number))
            if node["key"] in seen:
                skip.append((seen[node["key"]], number))
            seen[node["key"]] = number
            number += 1
    return np.array(chain, np.int64).reshape(-1, 2), np.array(skip, np.int64).reshape(-1, 2)


def design(texts: list[list[dict]]) -> tuple[np.ndarray, np.ndarray]:
    """The features of all tokens in one row, and the token that each belongs to."""
    features = [n["features"] for t in texts for n in t]
    return np.array([f for own in features for f in own], np.int64), np.repeat(np.arange(len(features)), [len(own) for own in features])


def label_scores(features: np.ndarray, owner: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Summed weights of each token's features, for each label."""
    return np.add.reduceat(weights[features], np.flatnonzero(np.diff(owner, prepend=-1)), axis=0)


def label_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each pair of labels stands side by side (0), and on equal tokens (1), in all texts of a task."""
    size = len(KINDS) + 1
    seen = np.zeros((2, size, size), np.int64)
    for batch in batches:
        texts = batch.column("nodes").to_pylist()
        label = np.array([n["label"] for t in texts for n in t], np.int64)
        for kind, pairs in enumerate(edges(texts)):
            np.add.at(seen[kind], (label[pairs[:, 0]], label[pairs[:, 1]]), 1)
    yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*np.nonzero(seen), seen[seen > 0])], names=["kind", "a", "b", "n"])


def fit_weights(features: np.ndarray, owner: np.ndarray, y: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Weights of the features for each label; tokens count by their ``share``."""
    weights = np.zeros((FEATURES, len(KINDS) + 1))
    speed = np.zeros_like(weights)
    target = np.eye(weights.shape[1])[y]
    for _ in range(300 if len(y) else 0):
        scores = label_scores(features, owner, weights)
        chance = np.exp(scores - scores.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        miss = ((chance - target) * share[:, None])[owner]
        slope = np.stack([np.bincount(features, miss[:, label], FEATURES) for label in range(weights.shape[1])], 1)
        speed = 0.9 * speed - 0.5 * (slope + 1e-4 * weights)
        weights += speed
    return weights


def fit_field(found: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Weights of the features, of neighbouring labels and of the labels of equal tokens.

    Pairs of labels are counted over all texts.  The features are fitted on at
    most ``SAMPLE`` tokens of each label, drawn from all texts by a hash, each
    standing for as many as its label has.
    """
    size = len(KINDS) + 1
    texts = found.where(F.size("nodes") > 0).select("nodes")
    pairs = np.zeros((2, size, size))
    for r in texts.mapInArrow(label_pairs, "kind long, a long, b long, n long").groupBy("kind", "a", "b").agg(F.sum("n").alias("n")).collect():
        pairs[r.kind, r.a, r.b] = r.n
    tokens = texts.select(F.explode("nodes").alias("node")).select("node.features", "node.label", F.xxhash64("node").alias("draw"))
    sizes = {r[0]: r[1] for r in tokens.groupBy("label").count().collect()}
    sample = top_n_per_group(tokens, ["label"], ["draw"], SAMPLE).toArrow().combine_chunks()
    y = sample["label"].to_numpy()
    lists = sample["features"].combine_chunks()
    count = np.asarray(lists.value_lengths(), np.int64) if len(y) else np.zeros(0, np.int64)
    drawn = np.bincount(y, minlength=size)
    share = np.array([sizes.get(k, 0) / max(drawn[k], 1) for k in range(size)])[y] / max(sum(sizes.values()), 1)
    weights = fit_weights(np.asarray(lists.flatten(), np.int64) if len(y) else y, np.repeat(np.arange(len(y)), count), y, share)

    together = pairs[0] + 0.5
    apart = together.sum(1, keepdims=True) * together.sum(0, keepdims=True) / together.sum()
    agree = np.trace(pairs[1])
    same = np.log((agree + 4) / (pairs[1].sum() - agree + 1))
    return weights, np.log(together / apart).clip(-2, 2), np.clip(same, 0, 3) * np.eye(size)


def beliefs(own: np.ndarray, chain: np.ndarray, skip: np.ndarray, beside: np.ndarray, same: np.ndarray) -> np.ndarray:
    """Label probabilities of all tokens after loopy message passing, from the scores of their own features."""
    pairs = np.concatenate([chain, skip])
    source, goal = np.concatenate([pairs[:, 0], pairs[:, 1]]), np.concatenate([pairs[:, 1], pairs[:, 0]])
    table = np.concatenate([np.repeat(beside[None], len(chain), 0), np.repeat(same[None], len(skip), 0)])
    table = np.concatenate([table, table.transpose(0, 2, 1)])
    back = np.roll(np.arange(len(source)), len(pairs))  # the same pair the other way round
    sent = np.zeros((len(source), own.shape[1]))
    total = own
    for _ in range(ROUNDS if len(pairs) else 0):
        given = (total[source] - sent[back])[:, :, None] + table
        top = given.max(1)
        new = top + np.log(np.exp(given - top[:, None]).sum(1))
        sent = 0.5 * sent + 0.5 * (new - new.max(1, keepdims=True))
        total = own.copy()
        np.add.at(total, goal, sent)
    chance = np.exp(total - total.max(1, keepdims=True))
    return chance / chance.sum(1, keepdims=True)


def label_tokens(field) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the spans that the field is sure of to those of the patterns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, beside, same = field.value
        for batch in batches:
            spans = []
            for base, nodes in zip(batch.column("base").to_pylist(), batch.column("nodes").to_pylist()):
                found = [(int(start), KINDS.index(kind), int(end)) for kind, start, end in (s.split(":") for s in base.split(",") if s)]
                if nodes:
                    chance = beliefs(label_scores(*design([nodes]), weights), *edges([nodes]), beside, same)
                    taken, last = sorted(found), 0
                    for node, label, sure in zip(nodes, chance.argmax(1).tolist(), chance.max(1).tolist()):
                        while last < len(taken) and taken[last][2] <= node["start"]:
                            last += 1
                        free = last == len(taken) or taken[last][0] >= node["end"]
                        if label and sure >= SURE and free:
                            found.append((node["start"], label - 1, node["end"]))
                spans.append(joined(found))
            rows = [batch.column(c) for c in batch.schema.names if c not in ("base", "nodes")]
            digests = pa.array([hashlib.sha256(b.encode()).hexdigest() for b in batch.column("base").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*rows, digests, pa.array(spans, pa.string())], names=["doc_id", *(f"n_{k}" for k in KINDS[:4]), "base_sha256", "spans"])

    return run


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers, and secrets in whole texts.

    Four kinds have fixed patterns.  A skip-chain conditional random field then
    labels every token with a digit or an at sign: neighbours influence each
    other, and so do equal tokens anywhere in a text, so that a password that
    is named once is found wherever it returns.  It learns from the patterns
    and from named secrets in all texts (``fit_field``), and only adds spans
    where no pattern matched.

    Returns per document the number of spans of each pattern, a digest of
    these spans and all spans as ``kind:start:end``, in code points with the
    end excluded.  Null texts count as empty.  Repeated rows get equal results,
    other columns are ignored, an empty table gives no rows.
    """
    ship_code_by_value()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    kind = f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, " + ", ".join(f"n_{k} long" for k in KINDS[:4])
    node = "struct<start: long, end: long, key: long, features: array<int>, label: int, follows: boolean>"
    found = stored(rows.mapInArrow(find_patterns, f"{kind}, base string, nodes array<{node}>"), "pattern-spans")
    field = docs.sparkSession.sparkContext.broadcast(fit_field(found))
    return found.mapInArrow(label_tokens(field), f"{kind}, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets in every document."""
    return personal_data(documents(spark, data_dir))
