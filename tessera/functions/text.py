"""Text splitting and tokenising as Column expressions.

Three token rules are in use across the word-count jobs:

- ``drop``: split lines at single spaces and drop every empty token.
- ``drop_trailing``: split lines at single spaces, drop trailing empty tokens
  only; an empty line gives one empty token, a line of spaces gives none.
- ``keep``: split lines at single spaces and keep every token.

Lines are the newline-separated pieces of a text; tabs are not separators.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EMPTIES = ("drop", "drop_trailing", "keep")

# Words for clustering: maximal runs of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"


def lines_of(text: Column) -> Column:
    """The newline-separated lines of a text as an array (null text: empty)."""
    return F.coalesce(F.split(text, "\n", -1), F.array().cast("array<string>"))


def line_tokens(line: Column, empties: str = "drop") -> Column:
    """Tokens of one line, split at single spaces, under an empties rule."""
    if empties not in EMPTIES:
        raise ValueError(f"empties must be one of {EMPTIES}, got {empties!r}")
    if empties == "keep":
        return F.split(line, " ", -1)
    if empties == "drop":
        return F.filter(F.split(line, " ", -1), lambda t: t != "")
    # drop_trailing: strip the trailing run of spaces, then split keeping
    # inner and leading empties.  '' -> [''], '   ' -> [].
    stripped = F.regexp_replace(line, r" +\z", "")
    return (
        F.when(line == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " ", -1))
    )


def text_tokens(text: Column, empties: str = "drop") -> Column:
    """All tokens of a multi-line text, line by line, as one array."""
    if empties == "drop":
        # Empty tokens vanish, so splitting at either separator is the same.
        return F.filter(
            F.coalesce(F.split(text, "[ \n]", -1), F.array().cast("array<string>")),
            lambda t: t != "",
        )
    return F.flatten(F.transform(lines_of(text), lambda ln: line_tokens(ln, empties)))


def words(text: Column) -> Column:
    """Lower-cased maximal runs of letters and digits; null text gives []."""
    return F.coalesce(
        F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def field(text: Column, sep_regex: str, position: int) -> Column:
    """Zero-based field of a split string; null when the field is missing."""
    return F.get(F.split(text, sep_regex, -1), position)


def mask_text(col: Column, suffix: str = "xxxx") -> Column:
    """First character (one code point) followed by a fixed suffix.

    An empty string gives just the suffix; null stays null.
    """
    return F.concat(F.substring(col, 1, 1), F.lit(suffix))
