"""Loading text files into typed tables with a status per line.

Every line becomes one row keyed by (path, line_no). Rows that cannot be
parsed keep their key, carry a status other than 'ok', and are also written to
a quarantine folder so they can be inspected and replayed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.records import parse_departments, parse_people, parse_staff, parse_visit_record
from tidelog.sources.sinks import write_parquet, write_quarantine
from tidelog.tables import read_table
from tidelog.sqltext import fields, int32, minute_time, utc

VISIT_COLUMNS = ["path", "line_no", "visitor", "account", "visit_time", "province", "city",
                 "ip", "item", "status"]


def staff_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_staff(read_table(spark, tables_dir, "staff_lines"))


def dept_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_departments(read_table(spark, tables_dir, "dept_lines"))


def people_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_people(read_table(spark, tables_dir, "people_lines"))


def visit_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_visit_record(read_table(spark, tables_dir, "visit_lines")).select(*VISIT_COLUMNS)


def write_load(parsed: DataFrame, source: DataFrame, keys: list[str], table_path: str,
               quarantine_path: str) -> None:
    """Write the typed rows, then the rejected rows of ``source`` as they came,
    with ``keys`` and status. Binary values are stored as they are."""
    write_parquet(parsed, table_path)
    rejected = parsed.where(F.col("status") != "ok").select(*keys, "status")
    write_quarantine(source.select(*keys, "value").join(rejected, keys), quarantine_path)


_STAFF_F = fields("value", ",")
_PEOPLE_F = fields("value", "|")
_VISIT_F = fields("value", ",")
_VISIT_T = minute_time("f[3]", "/")

# Expected rows of each load, as DuckDB SQL over the line tables.
STAFF_TABLE_LOAD_SQL = f"""
WITH s AS (SELECT path, line_no, {_STAFF_F} AS f FROM staff_lines)
SELECT path, line_no,
       CASE WHEN len(f) >= 4 THEN f[1] END AS Eno, CASE WHEN len(f) >= 4 THEN f[2] END AS Ename,
       CASE WHEN len(f) >= 4 THEN f[3] END AS Esex, CASE WHEN len(f) >= 4 THEN f[4] END AS Dno,
       CASE WHEN len(f) >= 4 THEN 'ok' ELSE 'arity' END AS status
FROM s
"""

DEPT_TABLE_LOAD_SQL = f"""
WITH s AS (SELECT path, line_no, {_STAFF_F} AS f FROM dept_lines)
SELECT path, line_no,
       CASE WHEN len(f) >= 3 THEN f[1] END AS Dno, CASE WHEN len(f) >= 3 THEN f[2] END AS Dname,
       CASE WHEN len(f) >= 3 THEN f[3] END AS Daddr,
       CASE WHEN len(f) >= 3 THEN 'ok' ELSE 'arity' END AS status
FROM s
"""

PEOPLE_TABLE_LOAD_SQL = f"""
WITH s AS (SELECT path, line_no, {_PEOPLE_F} AS f FROM people_lines),
t AS (SELECT *, {int32("f[3]")} AS age_value FROM s)
SELECT path, line_no,
       CASE WHEN len(f) >= 3 THEN f[1] END AS first_name,
       CASE WHEN len(f) >= 3 THEN f[2] END AS last_name,
       CASE WHEN len(f) >= 3 THEN age_value END AS age,
       CASE WHEN len(f) < 3 THEN 'arity' WHEN age_value IS NULL THEN 'invalid' ELSE 'ok' END AS status
FROM t
"""

VISIT_LOAD_SQL = f"""
WITH s AS (SELECT path, line_no, {_VISIT_F} AS f FROM visit_lines),
t AS (SELECT *, {_VISIT_T} AS ts,
             CASE WHEN len(f) <> 7 THEN 'arity' WHEN {_VISIT_T} IS NULL THEN 'invalid' ELSE 'ok' END AS status
      FROM s)
SELECT path, line_no,
       CASE WHEN status = 'ok' THEN f[1] END AS visitor, CASE WHEN status = 'ok' THEN f[2] END AS account,
       CASE WHEN status = 'ok' THEN {utc("ts")} END AS visit_time,
       CASE WHEN status = 'ok' THEN f[4] END AS province, CASE WHEN status = 'ok' THEN f[5] END AS city,
       CASE WHEN status = 'ok' THEN f[6] END AS ip, CASE WHEN status = 'ok' THEN f[7] END AS item,
       status
FROM t
"""
