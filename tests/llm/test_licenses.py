"""Licence notices against regular expressions over word lists, and expressions by hand."""

import re
from collections import Counter

import pytest

from tessera.llm import licenses


def plain(text):
    """Count every place of the four notices in the list of words."""
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    places = [(i, label) for i in range(len(words)) for phrase, label in licenses.NOTICES.items() if words[i:i + phrase.count(" ") + 1] == phrase.split()]
    return len(words), len(places), min(places)[0] if places else None, max(places)[0] if places else None, ",".join(sorted({x for _, x in places}))


TEXTS = [
    None, "", " \n", "the MIT license", "mit-license,Apache\n\nLicense; MIT  LICENSE mit license", "mitt license émit license", "CC BY 4.0 and cc-by-sa", "cc by cc by",
    "GNU General Public License, version 3. gnu general public\tlicensed", "ẞ İ K mit license É", "mit\x00license mit\x7flicense mit license", "apache license " * 5000 + "x" * 100_000,
]


def test_base_against_word_lists(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "clash"), (None, TEXTS[4], "clash")]
    got = licenses.license_scan(spark.createDataFrame(rows, "doc_id long, text string, labels string")).collect()
    assert Counter(tuple(r)[:6] for r in got) == Counter((i, *plain(t)) for i, t, _ in rows)
    assert all(set(r.base_labels.split(",")) <= set(r.labels.split(",")) | {""} and 0 <= r.score <= 1 for r in got)


def test_documents_against_word_lists(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    got = Counter(tuple(r)[:6] for r in licenses.document_licenses(spark, data_dir).collect())
    assert got == Counter((r.doc_id, *plain(r.text)) for r in docs.collect())
    assert any(r[2] for r in got)


@pytest.mark.parametrize("text, labels, score", [
    ("MIT", "mit", 0.95),
    ("GPL-2.0-or-later OR MIT AND Apache-2.0", "apache,gpl,mit", 0.9),
    ("(GPL-2.0-only OR MIT) AND GPL-3.0+", "gpl,mit", 0.4),
    ("GPL-2.0 WITH Classpath-exception-2.0", "gpl", 0.7),
    ("GPL-2.0 with Classpath-exception-2.0 and ((MIT", "gpl,mit", 0.7),
    ("MIT or", "mit", 0.95),
    ("MIT or (", "mit", 0.95),
    ("MIT ) */", "mit", 0.95),
    ("BSD-3-Clause. All of it", "bsd", 0.95),
    ("CC-BY-NC-4.0 or CC0-1.0", "cc-by-nc,cc0", 1.0),
])
def test_expressions(text, labels, score):
    found, freedom = licenses.evaluate(text)
    assert ",".join(sorted(found)) == labels and freedom == pytest.approx(score)


def test_no_expression():
    assert licenses.evaluate("") is None and licenses.evaluate("and or )") is None and licenses.evaluate("((") is None


def test_tags():
    find = licenses.automaton()
    scan = lambda text: licenses.scan_text(text, find)[5:]
    assert scan("ä code\n// SPDX-License-Identifier: (MIT OR GPL-3.0-only)\nint x;") == ("gpl,mit", 0.95)
    assert scan('"license": "Apache-2.0",\n') == ("apache", 0.9)
    assert scan("License: see the file") == ("", 0.0)
    assert scan("the license") == ("", 0.0)
    assert scan("SPDX-License-Identifier: MIT\n" * 3 + "Apache License") == ("apache,mit", 0.9)


def test_long_lines():
    find = licenses.automaton()
    scan = lambda text: licenses.scan_text(text, find)[5:]
    assert scan("é SPDX-License-Identifier: " + "GPL-2.0-only AND " * 500 + "AGPL-3.0-only\nMIT") == ("agpl,gpl", 0.3)
    assert scan("License:" + " " * 5000 + "MIT") == ("mit", 0.95)
    assert scan("License: " + "MIT OR " * 500 + "see the file") == ("", 0.0)
    assert scan("ß License: MIT, " * 100_000) == ("mit", 0.95)
    names = [f"{a}{b}{c}" for a in "bcd" for b in "aeiouxyz" for c in "klmn"]
    assert scan("SPDX-License-Identifier: (" + " OR (".join(names)) == (",".join(sorted(names)), 0.5)
