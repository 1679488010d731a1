"""Records to string field maps and back, as a hash store holds them."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def record_to_map(df: DataFrame, cols: Sequence[str]) -> Column:
    """A ``map<string,string>`` of the named columns; null values are left out."""
    pairs = []
    for c in cols:
        pairs += [F.lit(c), F.col(c).cast("string")]
    return F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())


def map_to_record(fields: Column, types: Mapping[str, str]) -> Column:
    """A struct with one typed field per key; missing keys become null."""
    return F.struct(*[F.try_element_at(fields, F.lit(k)).try_cast(t).alias(k) for k, t in types.items()])
