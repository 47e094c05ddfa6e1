"""A keyed cell store as a DataFrame.

A cell is (row_key, family, qualifier), compared exactly. The store holds one
row per cell version; a cell's content is its highest-version row. Writes,
deletes and change feeds are DataFrames applied with one shuffle on the cell
key, so each run is idempotent: applying the same input again gives the same
content. Every resolution is a partial-then-final aggregate, so a hot row key
never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL_KEY = ["row_key", "family", "qualifier"]
CELL_COLUMNS = CELL_KEY + ["value", "version"]


def _newest(df: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Highest-version row per cell; equal versions of a cell are equal rows."""
    carried = ["version", "value"] + (extra or [])
    newest = F.max(F.struct(*carried)).alias("_newest")
    return df.groupBy(*CELL_KEY).agg(newest).select(
        *CELL_KEY, *[F.col(f"_newest.{c}").alias(c) for c in carried])


def latest_cells(cells: DataFrame) -> DataFrame:
    """Current content: the newest version of every cell."""
    return _newest(cells.select(*CELL_COLUMNS)).select(*CELL_COLUMNS)


def upsert_cells(cells: DataFrame, writes: DataFrame) -> DataFrame:
    """Apply writes: per cell, the highest version among stored rows and
    writes wins; other cells of a row stay."""
    merged = cells.select(*CELL_COLUMNS).unionByName(writes.select(*CELL_COLUMNS))
    return latest_cells(merged)


def delete_cells(cells: DataFrame, deletes: DataFrame) -> DataFrame:
    """Remove the named cells (whatever the delete's version); other cells of
    the same row stay."""
    named = deletes.select(*CELL_KEY).distinct()
    return latest_cells(cells).join(named, CELL_KEY, "left_anti")


def apply_changes(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge a change feed of puts and deletes by version. Stored rows count
    as puts; per cell the highest version decides, and a delete leaves the
    cell absent."""
    stored = cells.select(*CELL_COLUMNS, F.lit("put").alias("op"))
    merged = stored.unionByName(changes.select(*CELL_COLUMNS, "op"))
    newest = _newest(merged, extra=["op"])
    return newest.where(F.col("op") == "put").select(*CELL_COLUMNS)


def column_cells(cells: DataFrame, family: str, qualifier: str) -> DataFrame:
    """(row_key, value, version) of the newest version of one column."""
    picked = cells.where((F.col("family") == family) & (F.col("qualifier") == qualifier))
    newest = F.max(F.struct("version", "value")).alias("_newest")
    return picked.groupBy("row_key").agg(newest).select(
        "row_key", F.col("_newest.value").alias("value"), F.col("_newest.version").alias("version"))


def lookup_column(keys: DataFrame, cells: DataFrame, family: str, qualifier: str,
                  key: str = "row_key") -> DataFrame:
    """One row per distinct key with the column's newest value, null when the
    row or column is absent."""
    wanted = keys.select(F.col(key).alias("row_key")).distinct()
    found = column_cells(cells, family, qualifier).select("row_key", "value")
    return wanted.join(found, "row_key", "left")


def family_rows(cells: DataFrame, family: str, qualifier: str, alias: str) -> DataFrame:
    """Rows with any cell in ``family``, showing one column of it (null when
    the row lacks that column)."""
    in_family = cells.where(F.col("family") == family)
    newest = F.max(F.when(F.col("qualifier") == qualifier,
                          F.struct("version", "value"))).alias("_newest")
    return in_family.groupBy("row_key").agg(newest).select(
        "row_key", F.col("_newest.value").alias(alias))


def rows_to_cells(rows: DataFrame, row_key: str, family: str, qualifier: str,
                  value: str, version: str | None = None) -> DataFrame:
    """Turn keyed result rows into cells, the value as text."""
    cols = [F.col(row_key).alias("row_key"), F.lit(family).alias("family"),
            F.lit(qualifier).alias("qualifier"), F.col(value).cast("string").alias("value")]
    if version is not None:
        cols.append(F.col(version).cast("long").alias("version"))
    return rows.select(*cols)
