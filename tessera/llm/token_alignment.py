"""How the tokens of two vocabularies line up in whole texts."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.packing import SPLIT_PATTERN
from tessera.llm.tables import documents, stored
from tessera.operators.udfs import ship_code_by_value

BLANK = "▁"
#: A blank between two characters that aren't white space begins a token in both vocabularies.
BETWEEN = re.compile(r"(?<=\S) (?=\S)")
WHITE = r"[\s\v\x1c-\x1f\x{85}\pZ]"
#: Texts with blanks beside other white space or at an end, which need not begin a token.
IRREGULAR = f" {WHITE}|{WHITE} |^ | $"
#: Words to encode each for itself: white space at an end would join that of the next word, and the libraries'
#: tables of letters differ in the last planes.
ODD = f"^{WHITE}|{WHITE}$|[\\x{{30000}}-\\x{{10FFFF}}]"
#: Characters that are aligned at a time.
SLICE = 1 << 23
#: So many of the commonest token pairs are sent to every task; the rest is joined.
FREQUENT = 1 << 19

COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def byte_characters() -> dict[str, int]:
    """The character that stands for each byte in a byte-level vocabulary.

    Visible characters of Latin-1 stand for themselves, the others in turn for
    the characters from 256 on.
    """
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b and b != 173]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TwoVocabularies:
    """Token ids of text parts in two vocabularies, with the bytes of every token."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.a = Tokenizer.from_str(byte_level)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        characters = byte_characters()
        names = self.a.get_vocab(with_added_tokens=False)
        self.bytes_a = [b""] * (max(names.values()) + 1)
        for token, i in names.items():
            self.bytes_a[i] = bytes(characters[c] for c in token)
        self.bytes_b = [self.piece_bytes(i) for i in range(self.b.vocab_size())]
        if any(b" " in token.lstrip(b" ") for token in self.bytes_b):
            raise ValueError("pieces of this vocabulary span blanks; its texts can't be aligned word by word")
        # the same tokens in an encoder that is faster on long texts
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks={token: i for i, token in enumerate(self.bytes_a)}, special_tokens={})
        self.sizes = [np.array(list(map(len, side)), np.int64) for side in (self.bytes_a, self.bytes_b)]
        #: Each id as text, followed by one of the signs between ids.
        self.signed = [b"%d%c" % (i, sign) for i in range(max(map(len, self.sizes))) for sign in b",|;"]
        self.signed_sizes = np.array(list(map(len, self.signed)))

    def piece_bytes(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[1:-1], 16)]) if self.b.is_byte(i) else piece.replace(BLANK, " ").encode()

    def encode(self, words: list[str], together: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All ids in A and how many each word has, then the same in B; none where the tokens don't spell it.

        Every word is encoded with a blank before it.  Where that begins a token, all go ``together`` into A.
        """
        texts = [b" " + p.encode() for p in words]
        whole, ends = b"".join(texts), np.cumsum(list(map(len, texts)), dtype=np.int64)
        if together:
            a = np.array(self.fast.encode_ordinary(whole.decode()), np.int64)
            size_a = np.diff(np.searchsorted(np.cumsum(self.sizes[0][a]), ends, "right"), prepend=0)
        else:
            a, size_a = joined([e.ids for e in self.a.encode_batch_fast([" " + p for p in words], add_special_tokens=False)])
        b, size_b = joined(self.b.encode(words, num_threads=1))
        spelt = np.ones(len(words), bool)
        for ids, count, names, sizes in ((a, size_a, self.bytes_a, self.sizes[0]), (b, size_b, self.bytes_b, self.sizes[1])):
            last = np.cumsum(count)
            if (np.append(0, np.cumsum(sizes[ids]))[last] != ends).any() or b"".join(map(names.__getitem__, ids.tolist())) != whole:
                for k, (first, end) in enumerate(zip(last - count, last)):
                    spelt[k] &= b"".join(names[i] for i in ids[first:end]) == texts[k]
        return a[np.repeat(spelt, size_a)], size_a * spelt, b[np.repeat(spelt, size_b)], size_b * spelt


def joined(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.fromiter(chain.from_iterable(lists), np.int64), np.fromiter(map(len, lists), np.int64, len(lists))


def terminals(end_a: np.ndarray, end_b: np.ndarray) -> np.ndarray:
    """The last token of each token's group, for two token rows over the same bytes.

    Tokens are numbered through, first A, then B.  Every token points to the
    farthest-reaching token that overlaps it; where both rows end, to the one
    of A.  Pointers are doubled until they stay.
    """
    start_a, start_b = np.append(0, end_a[:-1]), np.append(0, end_b[:-1])
    last_b = np.searchsorted(start_b, end_a) - 1
    last_a = np.searchsorted(start_a, end_b) - 1
    own = np.arange(len(end_a) + len(end_b))
    to = np.concatenate([
        np.where(end_b[last_b] > end_a, len(end_a) + last_b, own[:len(end_a)]),
        np.where(end_a[last_a] >= end_b, last_a, own[len(end_a):])])
    while True:
        farther = to[to]
        if (farther == to).all():
            return to
        to = farther


def links(end_a: np.ndarray, end_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of overlapping tokens, in order."""
    first = np.searchsorted(end_b, np.append(0, end_a[:-1]), "right")
    count = np.searchsorted(np.append(0, end_b[:-1]), end_a) - first
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return np.repeat(np.arange(len(end_a)), count), np.repeat(first, count) + place


class AlignedWords:
    """The groups and linked pairs of some distinct words."""

    def __init__(self, words: pa.Array, vocabularies: TwoVocabularies) -> None:
        odd = np.asarray(pc.match_substring_regex(words, ODD))
        self.place = np.argsort(np.argsort(odd, kind="stable"))
        parts = [vocabularies.encode(words.filter(pa.array(odd == kind)).to_pylist(), not kind) for kind in (False, True) if (odd == kind).any()]
        a, size_a, b, size_b = map(np.concatenate, zip(*parts)) if parts else [np.zeros(0, np.int64)] * 4
        end_a, end_b = (np.cumsum(sizes[ids]) for sizes, ids in zip(vocabularies.sizes, (a, b)))
        owner = np.repeat(np.arange(len(words)), size_a)
        left, right = links(end_a, end_b) if len(a) else (a, b)
        label = terminals(end_a, end_b) if len(a) else a
        last = label[:len(a)] == np.arange(len(a))  # a group's last token is one of A
        n_groups, n_links = (np.bincount(owner[x], minlength=len(words)) for x in (last, left))
        self.counts = np.stack([size_a, size_b, n_groups, n_links], 1)
        self.first = np.cumsum(n_links) - n_links
        self.pairs, self.pair = np.unique(a[left] << 32 | b[right], return_inverse=True)

        # the groups as text: every id and the sign after it, in the order of groups, A before B
        order = np.argsort(label * 2 + (np.arange(len(label)) >= len(a)), kind="stable")
        group, in_b = label[order], order >= len(a)
        sign = np.where(np.append(group[1:] != group[:-1], True)[:len(group)], 2, np.append(in_b[1:] != in_b[:-1], False)[:len(group)])
        signed = np.concatenate([a, b])[order] * 3 + sign
        ends = np.append(0, np.cumsum(vocabularies.signed_sizes[signed]))[np.append(0, np.cumsum(size_a + size_b))]
        text = b"".join(map(vocabularies.signed.__getitem__, signed.tolist()))
        self.groups = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(words), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(text)])


def summed(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys, values = keys[order], values[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first], np.add.reduceat(values, first) if len(first) else values


def slices(texts: Iterable[str], size: int = SLICE) -> Iterator[tuple[list[int], list[str]]]:
    """Some texts at a time, with their numbers; a text longer than ``size`` is cut at blanks that begin tokens."""
    numbers, held, length = [], [], 0
    for number, text in enumerate(texts):
        at = 0
        while at < len(text):
            cut = BETWEEN.search(text, at + size) if len(text) > at + size else None
            numbers.append(number)
            held.append(text[at:cut.start()] if cut else text[at:])
            length += len(held[-1])
            at = cut.end() if cut else len(text)
            if length >= size:
                yield numbers, held
                numbers, held, length = [], [], 0
    if held:
        yield numbers, held


def words_of(texts: list[str]) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The words between blanks that begin tokens: the text of each, the distinct words, and which each is."""
    array = pa.array(texts, pa.large_string())
    irregular = np.asarray(pc.match_substring_regex(array, IRREGULAR))
    lists = pc.split_pattern(array.filter(pa.array(~irregular)), " ")
    others = [BETWEEN.split(texts[k]) for k in np.flatnonzero(irregular)]
    counts = np.concatenate([np.asarray(lists.value_lengths(), np.int64), np.array(list(map(len, others)), np.int64)])
    owner = np.repeat(np.argsort(irregular, kind="stable"), counts)
    words = pa.concat_arrays([lists.flatten(), pa.array(list(chain.from_iterable(others)), pa.large_string())]).dictionary_encode()
    return owner, words.dictionary, np.asarray(words.indices, np.int64)


class TextSums:
    """Counts, groups and linked pairs of one text, added up slice by slice."""

    def __init__(self) -> None:
        self.counts, self.digest = np.zeros(len(COUNTS), np.int64), hashlib.sha256()
        self.pairs: list[tuple[np.ndarray, np.ndarray]] = []
        self.spelt = True

    def add(self, counts: np.ndarray, groups: memoryview, pairs: np.ndarray, times: np.ndarray, spelt: bool) -> None:
        self.spelt &= spelt
        if self.spelt:
            self.digest.update(b";" * bool(self.pairs) + groups[:-1])
            self.counts += counts
            self.pairs.append((pairs, times))

    def result(self) -> tuple[list[int], str, tuple[np.ndarray, np.ndarray]]:
        if not self.pairs or not self.spelt:
            return [0] * len(COUNTS), "", (np.zeros(0, np.int64),) * 2
        return self.counts.tolist(), self.digest.hexdigest(), self.pairs[0] if len(self.pairs) == 1 else summed(*map(np.concatenate, zip(*self.pairs)))


def add_texts(texts: list[str], vocabularies: TwoVocabularies, sums: list[TextSums]) -> None:
    """Align the distinct words of some texts, and add up what each text has of them."""
    owner, distinct, word = words_of(texts)
    words = AlignedWords(distinct, vocabularies)
    word = words.place[word]
    order = np.argsort(owner, kind="stable")
    owner, word = owner[order], word[order]
    bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
    counts = np.add.reduceat(words.counts[word], bounds[:-1], axis=0)
    spelt = np.minimum.reduceat(words.counts[word, 0], bounds[:-1]) > 0
    groups = words.groups.take(pa.array(word))
    _, ends, data = groups.buffers()
    ends, data = np.frombuffer(ends, np.int64)[bounds], memoryview(data or b"")

    found, times = summed(owner << 32 | word, np.ones(len(word), np.int64))  # each word of a text once
    count = words.counts[found & 0xFFFFFFFF, 3]
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    pair = words.pair[np.repeat(words.first[found & 0xFFFFFFFF], count) + place]
    found, times = summed(np.repeat(found >> 32 << 32, count) | pair, np.repeat(times, count))
    pairs, cuts = words.pairs[found & 0xFFFFFFFF], np.searchsorted(found >> 32, np.arange(len(texts) + 1))
    for k, total in enumerate(sums):
        total.add(counts[k], data[ends[k]:ends[k + 1]], pairs[cuts[k]:cuts[k + 1]], times[cuts[k]:cuts[k + 1]], bool(spelt[k]))


def align(vocabularies) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts and groups of each text, and its distinct linked pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        both = TwoVocabularies(*vocabularies.value)
        for batch in batches:
            sums = [TextSums() for _ in range(len(batch))]
            for numbers, texts in slices(text.as_py() or "" for text in batch.column("text")):
                add_texts(texts, both, [sums[n] for n in numbers])
            counts, digests, pairs = zip(*(s.result() for s in sums)) if sums else ((), (), ())
            counts = np.array(counts, np.int64).reshape(-1, len(COUNTS))
            ends = pa.array(np.cumsum([0, *(len(keys) for keys, _ in pairs)]), pa.int32())
            keys, times = (np.concatenate([np.zeros(0, np.int64), *(p[k] for p in pairs)]) for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), *map(pa.array, counts.T), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(ends, pa.array(keys)), pa.ListArray.from_arrays(ends, pa.array(times.astype(np.int32)))],
                names=["row", "doc_id", *COUNTS, "groups_sha256", "pairs", "times"])

    return run


def weigh(common) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Sums over the common pairs of each text, and the list of its other pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen, best = common.value
        for batch in batches:
            pairs, times = batch.column("pairs"), batch.column("times")
            ends = np.asarray(pairs.value_lengths(), np.int64).cumsum()
            pairs, times = np.asarray(pairs.flatten()), np.asarray(times.flatten())
            owner = np.searchsorted(ends, np.arange(len(pairs)), "right")
            at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
            found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
            total, top = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            np.add.at(total, owner[found], times[found] * seen[at[found]])
            np.add.at(top, owner[found], times[found] * best[at[found]])
            bounds = np.append(0, np.cumsum(np.bincount(owner[~found], minlength=len(batch))))
            rare = pa.StructArray.from_arrays([pa.array(pairs[~found]), pa.array(times[~found])], names=["pair", "times"])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(top), pa.array(total), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), rare)],
                names=[*batch.schema.names[:-2], "top", "total", "rare"])

    return run


def aligned_tokens(docs: DataFrame, byte_level: str, pieces: str, frequent: int = FREQUENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of a byte-level vocabulary (A) with those of a piece vocabulary (B).

    Both encode each text with a blank before it, special tokens in it as plain
    text.  Bytes at which a token ends in A and in B cut the tokens into
    groups: every token points to the farthest-reaching token that overlaps it,
    and doubling these pointers leads to the last token of the group.  A and B
    tokens that overlap are linked.  Since a single blank begins a token in
    both, texts are aligned by their distinct words, some millions of characters
    at a time.

    A pair of ids is counted in how many texts it is linked.  The ``frequent``
    most common pairs (a bounded table) go to every task; the rest is joined.

    Returns per text the number of tokens, groups and links, a digest of the
    groups, ``n_best`` (links whose pair is the commonest of its A id) and
    ``count_sum`` (the counts of all links).  Null and empty texts, and texts
    that the tokens don't spell byte for byte, have no tokens.  Rows that
    repeat are counted each for itself, long texts are aligned slice by slice,
    other columns are ignored, and an empty table gives no rows.  The
    vocabularies are given as files.
    """
    ship_code_by_value()
    spark = docs.sparkSession
    with open(byte_level, encoding="utf-8") as a, open(pieces, "rb") as b:
        vocabularies = spark.sparkContext.broadcast((a.read(), b.read()))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    kept = f"row long, doc_id {id_type}, " + ", ".join(f"{c} long" for c in COUNTS) + ", groups_sha256 string"
    aligned = stored(rows.mapInArrow(align(vocabularies), f"{kept}, pairs array<long>, times array<int>"), "aligned-tokens")

    seen = stored(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("seen")), "pair-counts")
    token = F.shiftright("pair", 32)
    most = seen.groupBy(token.alias("token")).agg(F.max("seen").alias("most"))
    judged = seen.join(most, token == F.col("token")).select("pair", "seen", (F.col("seen") == F.col("most")).cast("long").alias("best"))
    judged = stored(judged, "judged-pairs")
    top = judged.orderBy(F.desc("seen"), "pair").limit(frequent).orderBy("pair").toArrow()
    common = spark.sparkContext.broadcast(tuple(c.to_numpy() for c in top.columns))

    sums = stored(aligned.mapInArrow(weigh(common), f"{kept}, top long, total long, rare array<struct<pair: long, times: int>>"), "common-links")
    rare = sums.select("row", F.inline("rare")).join(judged, "pair").groupBy("row").agg(
        F.sum(F.col("times") * F.col("best")).alias("rare_top"), F.sum(F.col("times") * F.col("seen")).alias("rare_total"))
    none = F.lit(0)
    return sums.drop("rare").join(rare, "row", "left").select(
        "doc_id", *COUNTS, (F.col("top") + F.coalesce("rare_top", none)).alias("n_best"),
        (F.col("total") + F.coalesce("rare_total", none)).alias("count_sum"), "groups_sha256")


def document_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of every document line up in the byte-level and the piece vocabulary."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return aligned_tokens(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
