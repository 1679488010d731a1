"""Wide-column cell tables as DataFrames.

A cell table is a long DataFrame ``(row_key, family, qualifier, version,
value)``; a mutation log adds ``op`` ('put' or 'delete').  Every change
returns a new DataFrame (written as a new snapshot by the caller); nothing
is updated in place.  "Current" cells are the winners of each
``(row_key, family, qualifier)``: highest version, a put beats a delete at
the same version, and among puts the greatest value wins.  A winning delete
hides the cell; no older value shows through.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COORDS = ["row_key", "family", "qualifier"]
CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "value"]


def current_cells(log: DataFrame) -> DataFrame:
    """Fold a mutation log into its live cells.

    One aggregate per cell coordinate over ``(version, is_put, value)``;
    the maximum is combined map-side, so a cell with millions of versions
    is reduced inside each task before the shuffle.
    """
    op = F.col("op") if "op" in log.columns else F.lit("put")
    winner = F.max(F.struct(F.col("version"), (op == "put").cast("int").alias("is_put"), F.col("value"))).alias("_w")
    return (
        log.groupBy(*COORDS).agg(winner)
        .where(F.col("_w.is_put") == 1)
        .select(*COORDS, F.col("_w.version").alias("version"), F.col("_w.value").alias("value"))
    )


def cells_from_rows(df: DataFrame, row_key: str, cols: Sequence[str], family: str = "cf") -> DataFrame:
    """One cell per non-null column of each record: (row_key, family, qualifier, value)."""
    as_text = df.select(F.col(row_key).alias("row_key"), *[F.col(c).cast("string").alias(c) for c in cols])
    long = as_text.unpivot(["row_key"], list(cols), "qualifier", "value")
    return long.where(F.col("value").isNotNull()).select("row_key", F.lit(family).alias("family"), "qualifier", "value")


def cells_upsert(cells: DataFrame, puts: DataFrame) -> DataFrame:
    """Apply puts (with a version) to current cells; newest wins, others stay."""
    base = cells.select(*CELL_COLUMNS, F.lit("put").alias("op"))
    new = puts.select(*CELL_COLUMNS, (F.col("op") if "op" in puts.columns else F.lit("put")).alias("op"))
    return current_cells(base.unionByName(new))


def cells_get(cells: DataFrame, keys: Sequence[str] | DataFrame, family: str | None = None,
              qualifiers: Sequence[str] | None = None) -> DataFrame:
    """Cells of the given row keys, optionally of chosen qualifiers of one family.

    A literal key list becomes an ``IN`` filter that reaches the scan; a
    DataFrame of keys is a semi join.
    """
    if isinstance(keys, DataFrame):
        out = cells.join(keys.select("row_key"), "row_key", "left_semi")
    else:
        out = cells.where(F.col("row_key").isin(list(keys)))
    if family is not None:
        out = out.where(F.col("family") == family)
    if qualifiers is not None:
        out = out.where(F.col("qualifier").isin(list(qualifiers)))
    return out


def cells_to_rows(cells: DataFrame, qualifiers: Sequence[str], family: str = "cf") -> DataFrame:
    """One wide record per row key over the named qualifiers of one family.

    Current cells are unique per coordinate, so each pivot slot holds at
    most one value; absent cells are null.
    """
    picked = cells.where((F.col("family") == family) & F.col("qualifier").isin(list(qualifiers)))
    return picked.groupBy("row_key").pivot("qualifier", list(qualifiers)).agg(F.first("value"))


def cells_prefix_where(cells: DataFrame, prefix: str, family: str, qualifier: str, value: str,
                       keep_missing: bool = True) -> DataFrame:
    """Whole rows with a key prefix whose ``family:qualifier`` equals ``value``;
    with ``keep_missing`` rows lacking that column qualify too."""
    rows = cells.where(F.col("row_key").startswith(prefix))
    column = rows.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    if keep_missing:
        failing = column.where(~F.col("value").eqNullSafe(value)).select("row_key").distinct()
        return rows.join(failing, "row_key", "left_anti")
    passing = column.where(F.col("value") == value).select("row_key").distinct()
    return rows.join(passing, "row_key", "left_semi")


def cells_prefix_scan(cells: DataFrame, prefix: str, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """Chosen columns of rows whose key starts with ``prefix``."""
    return cells.where(
        F.col("row_key").startswith(prefix) & (F.col("family") == family) & F.col("qualifier").isin(list(qualifiers))
    )


def cells_range_scan(cells: DataFrame, start: str, stop: str) -> DataFrame:
    """Rows with ``start <= row_key < stop`` in binary order."""
    return cells.where((F.col("row_key") >= start) & (F.col("row_key") < stop))


def cells_delete_prefix(cells: DataFrame, prefix: str) -> DataFrame:
    """Drop whole rows whose key starts with ``prefix``."""
    return cells.where(~F.col("row_key").startswith(prefix))


def cells_delete(cells: DataFrame, targets: DataFrame) -> DataFrame:
    """Delete the current version of each target cell; no older value shows."""
    return cells.join(targets.select(*COORDS).distinct(), COORDS, "left_anti")


def hash_entries(cells: DataFrame, family: str = "cf") -> DataFrame:
    """Each row key's current cells of one family as a qualifier -> value map."""
    picked = cells.where(F.col("family") == family)
    return picked.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("qualifier", "value"))).alias("fields")
    )


def cells_table(spark: SparkSession, name: str, action: str, families: Sequence[str] = ("cf",)) -> None:
    """Administer a cell table partitioned by family.

    ``create``: create if absent.  ``recreate``: drop and create.
    ``drop``: drop if present.  ``families`` are the allowed families; the
    table is partitioned by family so a family's cells are read alone.
    """
    if action in ("recreate", "drop"):
        spark.sql(f"DROP TABLE IF EXISTS {name}")
    if action in ("create", "recreate"):
        allowed = ", ".join(f"'{f}'" for f in families)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} (row_key STRING, qualifier STRING, version BIGINT, value STRING, "
            f"family STRING) USING parquet PARTITIONED BY (family) "
            f"TBLPROPERTIES ('tessera.families' = \"{allowed}\")"
        )
    elif action != "drop":
        raise ValueError(f"unknown action {action!r}")
