"""Token alignment against a plain version that walks over every byte."""

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tessera.llm.token_alignment import aligned_tokens


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def token_spans(text, a, b):
    """Ids with first and last byte in both vocabularies."""
    ids_a = a.encode(" " + text, add_special_tokens=False)
    out = [[], []]
    # a byte-level token has one character for each byte
    at = 0
    for i, token in zip(ids_a.ids, ids_a.tokens):
        out[0].append((i, at, at + len(token)))
        at += len(token)
    assert a.decoder.decode(ids_a.tokens) == " " + text
    at = 0
    spelt = b""
    for i in b.encode(text):
        piece = bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()
        out[1].append((i, at, at + len(piece)))
        at += len(piece)
        spelt += piece
    return out if spelt == (" " + text).encode() else [[], []]


def plain(texts, vocabularies):
    found = []
    tokenizer, pieces = Tokenizer.from_file(vocabularies[0]), sentencepiece.SentencePieceProcessor(model_file=vocabularies[1])
    tokenizer.encode_special_tokens = True
    for text in texts:
        a, b = token_spans(text, tokenizer, pieces) if text else ([], [])
        links = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        ends = sorted({x[2] for x in a} & {y[2] for y in b})
        groups = ["|".join(",".join(str(t[0]) for t in side if low < t[2] <= high) for side in (a, b)) for low, high in zip([0, *ends], ends)]
        found.append((len(a), len(b), groups, links))
    seen = Counter(pair for *_, links in found for pair in set(links))
    best = Counter()
    for (left, _), n in seen.items():
        best[left] = max(best[left], n)
    return [(n_a, n_b, len(groups), len(links), sum(seen[p] == best[p[0]] for p in links), sum(seen[p] for p in links),
             hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "") for n_a, n_b, groups, links in found]


@pytest.mark.parametrize("frequent", [0, 20, 1 << 19])
def test_against_every_byte(spark, vocabularies, frequent):
    texts = ["unbelievable tokenisation", "the cat sat on the mat", "the the  the\n\n the", None, "", " ", " lead and trail ", "tab\tand\x0bmore \t x", "\n new\nline x",
             "ü ß 漢字 かな 🙂👩‍👩‍👧 é́", "<|endoftext|> <s> </s> <0x41>", "spelt ▁ otherwise", "1234567890 3.14159 it's we'll", "　wide spaces   x", "\x00 \x1c y", "the cat sat on the mat",
             "supercalifragilisticexpialidocious " * 50, "x" * 3000]
    df = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)] + [(None, "no id", "clash"), (1, "the cat sat on the mat", "clash")], "doc_id long, text string, row string")
    got = aligned_tokens(df, *vocabularies, frequent=frequent).collect()
    want = plain([r.text for r in df.collect()], vocabularies)
    ids = [*range(len(texts)), None, 1]
    assert Counter(tuple(r) for r in got) == Counter((i, *w) for i, w in zip(ids, want))
    assert sum(w[0] == 0 for w in want) == 3  # null, empty, and the text with the vocabulary's own blank


@pytest.mark.parametrize("size", [30, 1 << 20])
def test_slices_of_long_texts(vocabularies, size):
    from tessera.llm import token_alignment as ta
    texts = ["one two  three\tfour five " * 40, "x", " six"]
    both = ta.TwoVocabularies(*(open(path, "rb").read() if path.endswith("model") else open(path, encoding="utf-8").read() for path in vocabularies))
    sums = [ta.TextSums() for _ in texts]
    for numbers, held in ta.slices(texts, size):
        ta.add_texts(held, both, [sums[n] for n in numbers])
    want = plain(texts, vocabularies)
    assert [(*s.result()[0], s.result()[1]) for s in sums] == [(*w[:4], w[6]) for w in want]


def test_empty_table(spark, vocabularies):
    assert aligned_tokens(spark.createDataFrame([], "doc_id long, text string"), *vocabularies).count() == 0
