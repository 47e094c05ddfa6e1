"""Jobs over the keyed cell store and its change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators import keyed
from tidelog.operators.ordering import global_rank
from tidelog.functions.times import utc_date
from tidelog.session import new_run_dir
from tidelog.sources.cell_store import apply_to_store, create_store
from tidelog.tables import read_table

CITY_FAMILY, CITY_QUALIFIER = "info", "city"


def _cells(spark, tables_dir):
    return read_table(spark, tables_dir, "cells")


def _changes(spark, tables_dir):
    return read_table(spark, tables_dir, "cell_changes")


def cell_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.latest_cells(_cells(spark, tables_dir))


def cell_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store content after applying the feed's puts."""
    puts = _changes(spark, tables_dir).where(F.col("op") == "put")
    return keyed.upsert_cells(_cells(spark, tables_dir), puts)


def cell_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store content after removing every cell the feed deletes."""
    deletes = _changes(spark, tables_dir).where(F.col("op") == "delete")
    return keyed.delete_cells(_cells(spark, tables_dir), deletes)


def cell_apply_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.apply_changes(_cells(spark, tables_dir), _changes(spark, tables_dir))


def cell_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """info:city for every row key named in the change feed."""
    return keyed.lookup_column(_changes(spark, tables_dir), _cells(spark, tables_dir),
                               CITY_FAMILY, CITY_QUALIFIER)


def column_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows having info:city, with their position in row-key order."""
    found = keyed.column_cells(_cells(spark, tables_dir), CITY_FAMILY, CITY_QUALIFIER)
    ranked = global_rank(found.select("row_key", "value"), ["row_key"], rank="position")
    return ranked.select("position", "row_key", "value")


def family_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed.family_rows(_cells(spark, tables_dir), CITY_FAMILY, CITY_QUALIFIER, "city")


def city_dimension(cells: DataFrame) -> DataFrame:
    """(user_id, city): newest info:city per exact row key."""
    found = keyed.column_cells(cells, CITY_FAMILY, CITY_QUALIFIER)
    return found.select(F.col("row_key").alias("user_id"), F.col("value").alias("city"))


def user_city_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return city_dimension(_cells(spark, tables_dir))


def write_store(content: DataFrame, path: str) -> None:
    """Write a store's new content as a new folder (fails if it exists). The
    content is a pure function of the store and the changes, so applying
    the same changes again yields the same rows."""
    content.write.mode("errorifexists").parquet(path)


def refresh_by_day(spark: SparkSession, root: str, changes: DataFrame) -> DataFrame:
    """Apply a change feed to the store in `root`, one run per UTC date of its versions,
    and report what each run changed."""
    dated = changes.withColumn("day", utc_date(F.timestamp_millis("version")))
    days = [r["day"] for r in dated.select("day").distinct().orderBy("day").collect()]
    done = [(day, apply_to_store(spark, root, dated.where(F.col("day") == F.lit(day)))) for day in days]
    return spark.createDataFrame([(day, *[n[k] for k in ("added", "removed", "replaced", "total")]) for day, n in done],
                                 "day date, added long, removed long, replaced long, total long")


def cell_store_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the cells, bring them up to date from the change feed day by day, and report
    each day's changes."""
    root = new_run_dir(spark, "cell-store")
    create_store(spark, root, _cells(spark, tables_dir))
    return refresh_by_day(spark, root, _changes(spark, tables_dir))


_LATEST = """
SELECT row_key, family, qualifier, arg_max_null(value, version) AS value, max(version) AS version
FROM {src} GROUP BY row_key, family, qualifier
"""

# Expected results as DuckDB SQL over cells and cell_changes.
CELL_LATEST_SQL = _LATEST.format(src="cells")

CELL_UPSERT_SQL = _LATEST.format(src="""(
  SELECT row_key, family, qualifier, value, version FROM cells
  UNION ALL SELECT row_key, family, qualifier, value, version FROM cell_changes WHERE op = 'put')""")

CELL_DELETE_SQL = "SELECT * FROM (" + _LATEST.format(src="cells") + """) c
WHERE NOT EXISTS (SELECT 1 FROM cell_changes d WHERE d.op = 'delete' AND d.row_key = c.row_key
                  AND d.family = c.family AND d.qualifier = c.qualifier)"""

CELL_APPLY_CHANGES_SQL = """
WITH u AS (SELECT row_key, family, qualifier, value, version, 'put' AS op FROM cells
           UNION ALL SELECT row_key, family, qualifier, value, version, op FROM cell_changes),
w AS (SELECT row_key, family, qualifier, arg_max_null(value, version) AS value, arg_max_null(op, version) AS op,
             max(version) AS version FROM u GROUP BY row_key, family, qualifier)
SELECT row_key, family, qualifier, value, version FROM w WHERE op = 'put'
"""

_CITY = """(SELECT row_key, arg_max_null(value, version) AS value FROM cells
            WHERE family = 'info' AND qualifier = 'city' GROUP BY row_key)"""

CELL_LOOKUP_SQL = f"""
SELECT k.row_key, c.value FROM (SELECT DISTINCT row_key FROM cell_changes) k
LEFT JOIN {_CITY} c ON k.row_key = c.row_key
"""

COLUMN_SCAN_SQL = f"SELECT row_number() OVER (ORDER BY row_key) AS position, row_key, value FROM {_CITY} c"

FAMILY_SCAN_SQL = f"""
SELECT r.row_key, c.value AS city FROM (SELECT DISTINCT row_key FROM cells WHERE family = 'info') r
LEFT JOIN {_CITY} c ON r.row_key = c.row_key
"""

USER_CITY_DIMENSION_SQL = f"SELECT row_key AS user_id, value AS city FROM {_CITY} c"

CELL_STORE_REFRESH_SQL = """
WITH d AS (SELECT DISTINCT CAST(make_timestamp(version * 1000) AS DATE) AS day FROM cell_changes),
u AS (SELECT row_key, family, qualifier, value, version, 'put' AS op, 0 AS change, DATE '0001-01-01' AS day FROM cells
      UNION ALL SELECT row_key, family, qualifier, value, version, op, 1, CAST(make_timestamp(version * 1000) AS DATE)
      FROM cell_changes),
s AS (SELECT r.day, row_key, family, qualifier, max(struct_pack(version, change, value, op)) AS now,
             max(struct_pack(version, change, value, op)) FILTER (WHERE u.day < r.day) AS before
      FROM d r JOIN u ON u.day <= r.day GROUP BY ALL),
p AS (SELECT day, now, before, coalesce(now.op = 'put', false) AS is_there, coalesce(before.op = 'put', false) AS was_there FROM s)
SELECT day, count(*) FILTER (WHERE is_there AND NOT was_there) AS added,
       count(*) FILTER (WHERE was_there AND NOT is_there) AS removed,
       count(*) FILTER (WHERE is_there AND was_there AND (now.version <> before.version OR now.value IS DISTINCT FROM before.value)) AS replaced,
       count(*) FILTER (WHERE is_there) AS total
FROM p GROUP BY day
"""
