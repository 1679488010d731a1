"""Training sequences of several lengths, packed from whole documents."""

from __future__ import annotations

import array
import base64
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import documents, stored
from tessera.operators.udfs import ship_code_by_value

#: How this vocabulary splits a text before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"
#: The id that closes every document.
CLOSING_ID = 1
#: Sequence lengths, longest first; shorter ones are filled exactly.
TIERS = (2048, 1024, 512, 256)
#: A sequence with more free room than this is cut down to a shorter tier.
ROOM = 32
#: Tokens of a training step, for balanced steps.
STEP_TOKENS = 1 << 18
#: Words whose ids a task remembers.
MEMORY = 400_000


def word_encoder(ranks: bytes) -> Callable[[str], bytes]:
    """Token ids of whole texts, as little-endian 32-bit values.

    A blank between two other characters always starts a new token, so the
    words between such blanks are encoded one by one and remembered.
    """
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={END_OF_TEXT: len(table)})
    blank = re.compile(r"(?<=\S) (?=\S)")
    known: dict[str, bytes] = {}

    def ids(text: str) -> bytes:
        found = encoding.encode(text, allowed_special="all") if END_OF_TEXT in text else encoding.encode_ordinary(text)
        return array.array("I", found).tobytes()

    def encode(text: str) -> bytes:
        first, *words = text.split(" ")
        if not first or first[-1].isspace():
            first, *words = blank.split(text)
        out = [ids(first)]
        for word in words:
            got = known.get(word)
            if got is None:
                if not word or word[0].isspace() or word[-1].isspace():
                    # white space beside the blank: split with care
                    first, *words = blank.split(text)
                    return ids(first) + b"".join(known.get(w) or ids(" " + w) for w in words)
                if len(known) >= MEMORY:
                    known.clear()
                got = known[word] = ids(" " + word)
            out.append(got)
        return b"".join(out)

    return encode


def cut_documents(ranks, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut each document into full windows and a rest.

    A rest also gets the checksums of its two halves at the largest power of
    two below its length, should the packing cut it there.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(ranks.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "") + array.array("I", [CLOSING_ID]).tobytes()
                total = len(ids) // 4
                for start in range(0, total, longest):
                    part = ids[4 * start:4 * (start + longest)]
                    length = len(part) // 4
                    half = 1 << (length - 1).bit_length() - 1 if length > 1 else 0
                    rows.append((doc_id, start, length, zlib.crc32(part), total, half, zlib.crc32(part[:4 * half]), zlib.crc32(part[4 * half:])))
            columns = list(zip(*rows)) or [()] * 8
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], batch.schema.field("doc_id").type)] + [pa.array(c, pa.int64()) for c in columns[1:]],
                names=["doc_id", "start", "length", "crc", "doc_tokens", "half", "crc_head", "crc_rest"])

    return run


def pack_lengths(counts: dict[int, int], tiers: tuple[int, ...] = TIERS, room: int = ROOM) -> tuple[dict[int, int], list[tuple]]:
    """Plan the packing from nothing but the number of pieces of each length.

    The longest tier is packed first: its longest piece opens a sequence, and
    the gap takes the longest piece that still fits, down through the shorter
    ones.  Where a gap stays open, that many opening pieces are cut at a power
    of two: the head fills a sequence of a shorter tier exactly, and the rest
    goes back to fill gaps.

    Returns how many pieces of each length are cut, and slots ``(length, kind,
    first rank, last rank + 1, tier, first sequence of the tier, offset)``;
    kind 0 is a whole piece, 1 a head and 2 a rest.  The work depends on the
    number of different lengths, not on the number of pieces.
    """
    cuts: dict[int, int] = defaultdict(int)
    while True:
        # for each size, runs of pieces: length, kind, first rank, last rank + 1
        stock: dict[int, list[list[int]]] = defaultdict(list)
        slots: list[tuple] = []
        used = dict.fromkeys(tiers, 0)
        for length, count in counts.items():
            if count > cuts[length]:
                stock[length].append([length, 0, cuts[length], count])
            if cuts[length]:
                half = 1 << (length - 1).bit_length() - 1
                slots.append((length, 1, 0, cuts[length], half, used[half], 0))
                used[half] += cuts[length]
                stock[length - half].append([length, 2, 0, cuts[length]])
        more = False
        sizes = sorted(stock)
        while sizes:
            free, picked = tiers[0], []
            left: dict[int, int] = {}
            at = len(sizes) - 1
            while at >= 0:
                size = sizes[at]
                if size > free:
                    at = int(np.searchsorted(sizes, free, "right")) - 1
                    continue
                have = left.setdefault(size, sum(r[3] - r[2] for r in stock[size]))
                # as many of this size as fit, while a sequence can have them
                take = min(free // size, have)
                if take:
                    picked.append((size, take))
                    left[size] -= take
                    free -= size * take
                at -= 1
            times = min(sum(r[3] - r[2] for r in stock[size]) // take for size, take in picked)
            offset = 0
            for size, take in picked:
                for _ in range(take):
                    need, base = times, used[tiers[0]]
                    while need:
                        run = stock[size][-1]
                        n = min(need, run[3] - run[2])
                        slots.append((run[0], run[1], run[2], run[2] + n, tiers[0], base, offset))
                        if free > room and offset == 0 and run[1] == 0 and size > 2 * tiers[-1]:
                            cuts[run[0]] += n
                            more = True
                        run[2] += n
                        base += n
                        need -= n
                        if run[2] == run[3]:
                            stock[size].pop()
                    offset += size
            used[tiers[0]] += times
            sizes = [s for s in sizes if stock[s]]
        if not more:
            return dict(cuts), slots


def packed_sequences(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into sequences of at most 2048 tokens, almost without padding.

    Each document is tokenised once and cut into windows of 2048 and a rest.
    The number of rests of each length (at most 2048 numbers) is enough to plan
    the packing: rests longer than 1024 open a long sequence, shorter ones fill
    its gap, and where nothing fits a rest is cut so that a shorter tier is
    filled exactly.  Every piece then looks up its place by its length and its
    rank among pieces of that length.  Sequences of each tier are dealt evenly
    over training steps, so that all steps hold about as many tokens.

    A null text counts as empty and gives the closing id alone.  Rows that
    repeat are packed each for itself, other columns are ignored, and an empty
    table gives no rows.  ``vocabulary`` is the file of token ranks.
    """
    ship_code_by_value()
    spark = docs.sparkSession
    with open(vocabulary, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    numbers = "start long, length long, crc long, doc_tokens long, half long, crc_head long, crc_rest long"
    pieces = rows.mapInArrow(cut_documents(ranks, TIERS[0]), f"doc_id {id_type}, {numbers}")
    groups = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = stored(pieces.withColumn("deal", F.pmod(F.xxhash64("doc_id", "start"), F.lit(groups))), "document-pieces")

    # rank among the pieces of one length: those of earlier deals, then those of the own
    sizes = stored(pieces.groupBy("length", "deal").agg(F.count("*").alias("pieces")), "piece-lengths")
    before = sizes.select("length", "deal", (F.sum("pieces").over(Window.partitionBy("length").orderBy("deal")) - F.col("pieces")).alias("before"))
    own = F.row_number().over(Window.partitionBy("length", "deal").orderBy("doc_id", "start")) - 1
    ranked = pieces.withColumn("own", own).join(before, ["length", "deal"]).withColumn("rank", F.col("before") + F.col("own"))

    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    cuts, slots = pack_lengths(counts)
    slots = sorted(slots)
    tiers: dict[int, int] = defaultdict(int)
    for _, _, first, last, tier, base, _ in slots:
        tiers[tier] = max(tiers[tier], base + last - first)
    steps = max(1, round(sum(t * n for t, n in tiers.items()) / STEP_TOKENS))
    table = np.array(slots, np.int64).reshape(-1, 7)
    firsts = dict(zip(tiers, np.cumsum([0, *tiers.values()])))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = (table[:, 0] * 4 + table[:, 1]) << 46 | table[:, 2]
        for batch in batches:
            column = {n: batch.column(n).to_numpy(zero_copy_only=False) for n in batch.schema.names if n != "doc_id"}
            cut = column["rank"] < np.array([cuts.get(x, 0) for x in column["length"].tolist()], np.int64)
            whole, split = np.flatnonzero(~cut), np.flatnonzero(cut)
            at = np.concatenate([whole, split, split])
            kind = np.repeat([0, 1, 2], [len(whole), len(split), len(split)])
            get = {n: c[at] for n, c in column.items()}
            slot = table[np.searchsorted(keys, (get["length"] * 4 + kind) << 46 | get["rank"], "right") - 1]
            tier = slot[:, 4]
            index = slot[:, 5] + get["rank"] - slot[:, 2]
            number = lambda values: np.array([values[t] for t in tier.tolist()], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(at))] + [pa.array(x, pa.int64()) for x in (
                    get["start"] + np.where(kind == 2, get["half"], 0),
                    np.choose(kind, [get["length"], get["half"], get["length"] - get["half"]]),
                    np.choose(kind, [get["crc"], get["crc_head"], get["crc_rest"]]),
                    get["doc_tokens"], index + number(firsts), slot[:, 6], tier, index * steps // np.maximum(number(tiers), 1))],
                names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "tier", "step"])

    return ranked.select("doc_id", "start", "length", "crc", "doc_tokens", "half", "crc_head", "crc_rest", "rank").mapInArrow(
        place, f"doc_id {id_type}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, tier long, step long")


def document_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """The pieces of all documents with their places in training sequences."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return packed_sequences(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.tiktoken"))
