"""The keyed cell store as a table that changes in place.

Cells are dealt over buckets by a hash of the row key. Applying changes rewrites only the
buckets in which a cell changes, and looking up keys reads only theirs. A deleted cell
leaves its version behind, so that changes may come late and in any order.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.keyed import CELL_COLUMNS, CELL_KEY, lookup_column
from tidelog.sources.commits import Entry, current, new_folder, publish, read_parts

BUCKETS = 64
# Tasks that write one bucket.
WRITERS = 4
STORED = "row_key string, family string, qualifier string, value string, version long, op string"
NOTHING = {"added": 0, "removed": 0, "replaced": 0}


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("row_key"), F.lit(buckets)).cast("int")


def _newest(rows: DataFrame) -> DataFrame:
    """Per cell the row of the highest version; a change goes before a stored row."""
    top = F.max(F.struct("version", "is_change", "value", "op")).alias("top")
    return rows.groupBy("bucket", *CELL_KEY).agg(top).select("bucket", *CELL_KEY, "top.value", "top.version", "top.op")


def _write(spark: SparkSession, root: str, rows: DataFrame, live: dict[int, int], buckets: int) -> None:
    """Write the buckets of `rows` anew and put them in force with their numbers of
    cells. A bucket is written by a few tasks, so that a row with very many cells is not
    one task's work."""
    folder = new_folder("cells")
    rows.repartition("bucket", F.pmod(F.xxhash64(*CELL_KEY), F.lit(WRITERS))).write.partitionBy("bucket").parquet(f"{root}/{folder}")
    publish(spark, root, [Entry("cells", str(b), f"{folder}/bucket={b}", json.dumps({"cells": n, "buckets": buckets}))
                          for b, n in live.items()])


def create_store(spark: SparkSession, root: str, cells: DataFrame, buckets: int = BUCKETS) -> None:
    """Store the newest version of every cell, for the first time."""
    if current(spark, root):
        raise ValueError(f"{root} holds a store already")
    rows = _newest(cells.select(*CELL_COLUMNS, F.lit("put").alias("op"), F.lit(False).alias("is_change"), _bucket(buckets).alias("bucket")))
    live = {r["bucket"]: r["count"] for r in rows.groupBy("bucket").count().collect()}
    if live:
        _write(spark, root, rows, live, buckets)
    else:
        publish(spark, root, [Entry("cells", "0", None, json.dumps({"cells": 0, "buckets": buckets}))])


def _info(entries: dict[tuple[str, str], Entry]) -> tuple[int, int]:
    """Number of buckets, and of cells in all of them."""
    notes = [json.loads(e.info) for e in entries.values()]
    return notes[0]["buckets"], sum(n["cells"] for n in notes)


def apply_to_store(spark: SparkSession, root: str, changes: DataFrame) -> dict[str, int]:
    """Merge changes (cell columns and op, 'put' or 'delete') into the store by version.

    Returns how many cells were added, removed and replaced, and the total after it.
    Buckets without such a cell keep their files; changes applied again change nothing.
    """
    entries = current(spark, root)
    buckets, total = _info(entries)
    fresh = _newest(changes.select(*CELL_COLUMNS, "op", F.lit(True).alias("is_change"), _bucket(buckets).alias("bucket"))).persist()
    try:
        touched = sorted(r["bucket"] for r in fresh.select("bucket").distinct().collect())  # at most all buckets
        stored = read_parts(spark, root, [entries[("cells", str(b))] for b in touched if ("cells", str(b)) in entries], STORED)
        before = stored.select(*CELL_KEY, F.col("version").alias("_version"), F.col("value").alias("_value"), F.col("op").alias("_op"))
        newer = fresh.join(before, CELL_KEY, "left").where(
            F.col("_version").isNull() | (F.col("version") > F.col("_version"))
            | (F.col("version") == F.col("_version")) & ~(F.col("value").eqNullSafe(F.col("_value")) & (F.col("op") == F.col("_op"))))
        was, now = F.coalesce(F.col("_op") == "put", F.lit(False)), F.col("op") == "put"
        counts = {r["bucket"]: r for r in newer.groupBy("bucket").agg(
            F.count_if(~was & now).alias("added"), F.count_if(was & ~now).alias("removed"),
            F.count_if(was & now).alias("replaced")).collect()}
        if counts:
            parts = [entries[("cells", str(b))] for b in counts if ("cells", str(b)) in entries]
            old = read_parts(spark, root, parts, STORED).select("*", F.lit(False).alias("is_change"), _bucket(buckets).alias("bucket"))
            new = fresh.where(F.col("bucket").isin(list(counts))).withColumn("is_change", F.lit(True))
            sizes = {int(e.part): json.loads(e.info)["cells"] for e in parts}
            _write(spark, root, _newest(old.unionByName(new)),
                   {b: sizes.get(b, 0) + r["added"] - r["removed"] for b, r in counts.items()}, buckets)
    finally:
        fresh.unpersist()
    out = {k: sum(r[k] for r in counts.values()) for k in NOTHING}
    return out | {"total": total + out["added"] - out["removed"]}


def read_store(spark: SparkSession, root: str, keys: DataFrame | None = None) -> DataFrame:
    """The store's cells; with `keys` (row_key), those of the buckets that hold them."""
    entries = current(spark, root)
    parts = list(entries.values())
    if keys is not None:
        wanted = keys.select(_bucket(_info(entries)[0]).alias("bucket")).distinct().collect()  # at most all buckets
        parts = [entries[k] for k in (("cells", str(r["bucket"])) for r in wanted) if k in entries]
    return read_parts(spark, root, parts, STORED).where("op = 'put'").select(*CELL_COLUMNS)


def lookup_in_store(spark: SparkSession, root: str, keys: DataFrame, family: str, qualifier: str) -> DataFrame:
    """One column for each distinct key (row_key), null where it is absent. Only the
    buckets of these keys are read."""
    return lookup_column(keys, read_store(spark, root, keys), family, qualifier)
