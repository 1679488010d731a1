"""Licences that whole texts name: notices in words, and tagged licence expressions."""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import documents
from tessera.operators.udfs import ship_code_by_value

#: The notices that are counted, with their labels.
NOTICES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Further notices, which only add labels.
OTHER_NOTICES = {
    "gnu lesser general public license": "lgpl", "gnu library general public license": "lgpl", "gnu affero general public license": "agpl",
    "mozilla public license": "mpl", "eclipse public license": "epl", "bsd license": "bsd", "clause bsd": "bsd", "isc license": "isc",
    "creative commons attribution": "cc-by", "cc by sa": "cc-by-sa", "cc by nc": "cc-by-nc", "cc by nd": "cc-by-nd", "cc0": "cc0", "all rights reserved": "reserved",
}
#: What stands before a licence expression.  After the last one only known licences count.
TAGS = ("spdx license identifier", "license expression", "license")
#: How freely a text may be used, from 1 (as one likes) to 0 (not at all).
FREEDOM = {
    "cc0": 1.0, "unlicense": 1.0, "0bsd": 1.0, "mit": 0.95, "isc": 0.95, "bsd": 0.95, "zlib": 0.95, "apache": 0.9, "cc-by": 0.85,
    "mpl": 0.6, "epl": 0.6, "lgpl": 0.55, "cc-by-sa": 0.5, "gpl": 0.4, "agpl": 0.3, "cc-by-nd": 0.2, "cc-by-nc": 0.15, "reserved": 0.0,
}
UNKNOWN = 0.5
#: How tightly the operators of licence expressions bind.
BINDING = {"or": 1, "and": 2, "with": 3}
EXPRESSION = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")
#: Between a tag and its expression.
ASSIGNED = re.compile(r"[\"']?\s*[:=]\s*[\"']?")
FAMILY = re.compile(r"0?[a-z]+0?(?:-(?!or-|only)[a-z]+)*")
#: Capitals in lower case, and a blank for every other byte that no word has.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def family(name: str) -> str:
    """The licence without its version: ``gpl`` of ``GPL-2.0-or-later``."""
    found = FAMILY.match(name.lower())
    return found.group() if found else name.lower()


def evaluate(text: str, start: int = 0, stop: int = sys.maxsize) -> tuple[set[str], float] | None:
    """Labels and freedom of the licence expression that begins at ``start``.

    The expression ends at the first word that can't continue it, and open
    brackets close there.  Operators wait on a stack until one comes that binds
    less tightly.  Of licences joined by *or* the freest counts, by *and* the
    strictest; an exception (*with*) halves what a licence forbids.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []

    def settle(binding: int) -> None:
        while waiting and waiting[-1] != "(" and BINDING[waiting[-1]] >= binding:
            operator, (right, b), (left, a) = waiting.pop(), values.pop(), values.pop()
            if operator == "with":
                values.append((left, (1 + a) / 2))
            else:
                few, many = sorted((left, right), key=len)
                many |= few
                values.append((many, max(a, b) if operator == "or" else min(a, b)))

    operand = True
    for match in EXPRESSION.finditer(text, start, stop):
        word = match.group()
        binding = BINDING.get(word.lower())
        if operand and word == "(":
            waiting.append(word)
        elif operand and binding is None and word != ")":
            label = family(word.rstrip("."))
            values.append(({label}, FREEDOM.get(label, UNKNOWN)))
            operand = False
        elif not operand and binding:
            settle(binding)
            waiting.append(word.lower())
            operand = True
        elif not operand and word == ")" and "(" in waiting:
            settle(0)
            waiting.pop()
        else:
            break
    while operand and waiting:  # an operator without a right side, and brackets after it
        operand = waiting.pop() == "("
    while waiting:
        settle(0)
        if waiting:
            waiting.pop()
    return values[0] if values else None


def automaton() -> ahocorasick.Automaton:
    """Finds all notices and tags in one pass over the words of a text."""
    found = ahocorasick.Automaton()
    for phrase in {**NOTICES, **OTHER_NOTICES, **dict.fromkeys(TAGS)}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def tagged(text: str, place: int, stop: int, tag: str) -> tuple[set[str], float] | None:
    """The expression between a tag's end and its line's, after a colon or equals sign."""
    start = ASSIGNED.match(text, place, stop)
    value = evaluate(text, start.end(), stop) if start else None
    return value if value and (tag != TAGS[-1] or value[0] <= FREEDOM.keys()) else None


def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find = automaton()
    for batch in batches:
        rows = [scan_text(text.as_py() or "", find) for text in batch.column("text")]
        columns = list(zip(*rows)) or [()] * 7
        kinds = (pa.int64(),) * 4 + (pa.string(),) * 2 + (pa.float64(),)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                         names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])


def scan_text(text: str, find: ahocorasick.Automaton) -> tuple:
    data = text.encode()
    plain = data.translate(WORD_BYTES)
    words = re.sub(rb"  +", b" ", b" " + plain + b" ").decode("latin-1")
    found = sorted((end - len(phrase) - 1, phrase) for end, phrase in find.iter(words))
    base, tags, last, number = [], [], 0, 0
    labels, freedom = set(), []
    for start, phrase in found:
        number += words.count(" ", last, start)
        last = start
        if phrase in NOTICES:
            base.append((number, NOTICES[phrase]))
        if phrase in TAGS:
            tags.append((number + phrase.count(" "), phrase))
        else:
            label = NOTICES.get(phrase) or OTHER_NOTICES[phrase]
            labels.add(label)
            freedom.append(FREEDOM[label])
    places = re.finditer(rb"[^ ]+", plain)
    at = end = place = 0
    stop = -1
    for number, tag in sorted(tags):  # the line after each tag's last word, in the text itself
        if number >= at:
            before, end, at = end, next(islice(places, number - at, None)).end(), number + 1
            place += len(data[before:end].decode())
        if stop < place:
            stop = text.find("\n", place)
            stop = stop if stop >= 0 else len(text)
        value = tagged(text, place, stop, tag)
        if value:
            labels |= value[0]
            freedom.append(value[1])
    numbers = [n for n, _ in base]
    return (words.count(" ") - 1, len(base), min(numbers, default=None), max(numbers, default=None),
            ",".join(sorted({label for _, label in base})), ",".join(sorted(labels)), min(freedom, default=0.0))


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the licences that each whole text names, and how freely they let it be used.

    An Aho-Corasick automaton runs over the words of a text (letters, digits
    and everything beyond ASCII; capitals A to Z count as small) and finds
    notices such as *Apache License* and tags such as *SPDX-License-Identifier*.
    What follows a tag in its line, however long, is evaluated as a licence
    expression with *and*, *or*, *with* and brackets.

    Returns ``n_words``, ``n_base`` (places of the four notices that are
    counted), the first and last word where one starts, their labels, all
    ``labels``, and ``score``: 1 for free use, lower for each condition, and
    the strictest where several licences are named; 0 without any.  Null texts
    count as empty.  Rows that repeat get equal results, other columns are
    ignored, and an empty table gives no rows.
    """
    ship_code_by_value()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"doc_id {id_type}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names."""
    return license_scan(documents(spark, data_dir))
