"""Numbers held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by decimal digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"


def integer_text(col: Column, trim: bool = False) -> Column:
    """Int value of text that is exactly an optionally signed run of digits
    (after trimming spaces when ``trim``); anything else, and numbers that do
    not fit an int, give null."""
    t = F.trim(col) if trim else col
    return F.when(t.rlike(INTEGER_TEXT), t).try_cast("int")
