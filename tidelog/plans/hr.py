"""Staff and department reports over comma-separated text files.

Staff lines are Eno,Ename,Esex,Dno and department lines Dno,Dname,Daddr. Lines
with too few fields are left out and counted. Staff join departments on Dno
compared exactly; repeated lines and repeated Dno multiply pairs.

The two counting reports aggregate staff per department number before the
join, so a department holding a large share of the staff never becomes one
hot join key, and only one row per Dno crosses the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.records import parse_departments, parse_staff
from tidelog.sources.sinks import write_bucketed, write_avro, write_parquet
from tidelog.tables import read_table
from tidelog.sqltext import fields, int32, minute_time, utc

ROSTER_COLUMNS = ["Eno", "Ename", "Esex", "Dname", "Daddr"]


def staff_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_staff(read_table(spark, tables_dir, "staff_lines"))


def department_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_departments(read_table(spark, tables_dir, "dept_lines"))


def _ok(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == "ok")


def roster(staff: DataFrame, departments: DataFrame) -> DataFrame:
    """One row per matching (staff line, department line) pair."""
    return _ok(staff).join(_ok(departments), "Dno").select(*ROSTER_COLUMNS)


def store_roster_inputs(spark: SparkSession, tables_dir: str, staff: str, departments: str, buckets: int) -> None:
    """Save the parsed staff and department lines as catalog tables stored by department
    number. ``roster`` of the two tables then needs no shuffle, however often it runs."""
    write_bucketed(staff_table(spark, tables_dir), staff, "Dno", buckets)
    write_bucketed(department_table(spark, tables_dir), departments, "Dno", buckets)


def headcount(staff: DataFrame, departments: DataFrame, sex: str = "M") -> DataFrame:
    """Pairs with Esex exactly ``sex``, counted per department name."""
    per_dno = _ok(staff).where(F.col("Esex") == sex).groupBy("Dno").agg(F.count(F.lit(1)).alias("n"))
    joined = per_dno.join(_ok(departments).select("Dno", "Dname"), "Dno")
    return joined.groupBy("Dname").agg(F.sum("n").cast("long").alias("Number"))


def match_count(staff: DataFrame, departments: DataFrame, needle: str = "M") -> DataFrame:
    """Pairs whose record Eno,Ename,Esex,Dname,Daddr contains ``needle``,
    counted per department name. The separator cannot create a match, so the
    record matches exactly when a staff field or a department field does."""
    staff_hit = F.concat_ws(",", "Eno", "Ename", "Esex").contains(needle)
    per_dno = (_ok(staff).groupBy("Dno", staff_hit.alias("staff_hit"))
               .agg(F.count(F.lit(1)).alias("n")))
    dept_hit = F.concat_ws(",", "Dname", "Daddr").contains(needle)
    depts = _ok(departments).select("Dno", "Dname", dept_hit.alias("dept_hit"))
    joined = per_dno.join(depts, "Dno").where(F.col("staff_hit") | F.col("dept_hit"))
    return joined.groupBy(F.col("Dname").alias("name")).agg(F.sum("n").cast("long").alias("count"))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") != "ok").select("path", "line_no", "status")


def roster_exceptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staff lines that the roster drops or repeats: too few fields, or a
    department number that no line or several lines define."""
    defined = _ok(department_table(spark, tables_dir)).groupBy("Dno").agg(F.count(F.lit(1)).alias("_n"))
    matched = staff_table(spark, tables_dir).join(defined, "Dno", "left").withColumn(
        "matches", F.coalesce("_n", F.lit(0)))
    problem = F.when(F.col("status") == "arity", "arity").when(F.col("matches") == 0, "unknown").otherwise("ambiguous")
    return matched.where("matches != 1").select("path", "line_no", "Eno", "Dno", "matches", problem.alias("problem"))


def employee_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each employee with the department's name and address."""
    return roster(staff_table(spark, tables_dir), department_table(spark, tables_dir))


def department_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Male employees (Esex exactly 'M') per department name."""
    return headcount(staff_table(spark, tables_dir), department_table(spark, tables_dir))


def department_match_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined records containing a capital M, per department name."""
    return match_count(staff_table(spark, tables_dir), department_table(spark, tables_dir))


DEFAULT_REPORT_SQL = """
SELECT d.Dname, count(s.Esex) AS Number
FROM staff s JOIN departments d ON s.Dno = d.Dno
WHERE s.Esex = 'M'
GROUP BY d.Dname
"""


def register_views(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Register the parsed, accepted staff and department rows as the views
    ``staff`` and ``departments``."""
    views = {
        "staff": _ok(staff_table(spark, tables_dir)).drop("status"),
        "departments": _ok(department_table(spark, tables_dir)).drop("status"),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def sql_report(spark: SparkSession, tables_dir: str, sql_text: str = DEFAULT_REPORT_SQL) -> DataFrame:
    """Run a user's SQL over the registered views; by default the male
    headcount per department name."""
    register_views(spark, tables_dir)
    return spark.sql(sql_text)


def run_employee_roster(spark: SparkSession, tables_dir: str, out_path: str) -> dict:
    """Write the roster as Avro (failing if ``out_path`` exists) and report
    the lines left out."""
    staff, depts = staff_table(spark, tables_dir), department_table(spark, tables_dir)
    write_avro(roster(staff, depts), out_path)
    return {"rejected_staff": rejected_lines(staff).count(),
            "rejected_departments": rejected_lines(depts).count()}


def run_department_headcount(spark: SparkSession, tables_dir: str, out_path: str) -> dict:
    staff, depts = staff_table(spark, tables_dir), department_table(spark, tables_dir)
    write_parquet(headcount(staff, depts), out_path)
    return {"rejected_staff": rejected_lines(staff).count(),
            "rejected_departments": rejected_lines(depts).count()}


def run_department_match_count(spark: SparkSession, tables_dir: str, out_path: str) -> dict:
    staff, depts = staff_table(spark, tables_dir), department_table(spark, tables_dir)
    write_parquet(match_count(staff, depts), out_path)
    return {"rejected_staff": rejected_lines(staff).count(),
            "rejected_departments": rejected_lines(depts).count()}


_S = f"(SELECT {fields('value', ',')} AS f FROM staff_lines)"
_D = f"(SELECT {fields('value', ',')} AS f FROM dept_lines)"
_PAIRS = f"""
WITH s AS (SELECT f[1] AS Eno, f[2] AS Ename, f[3] AS Esex, f[4] AS Dno FROM {_S} WHERE len(f) >= 4),
d AS (SELECT f[1] AS Dno, f[2] AS Dname, f[3] AS Daddr FROM {_D} WHERE len(f) >= 3),
p AS (SELECT s.Eno, s.Ename, s.Esex, d.Dname, d.Daddr FROM s JOIN d ON s.Dno = d.Dno)
"""

# Expected results as DuckDB SQL over the line tables.
EMPLOYEE_ROSTER_SQL = _PAIRS + "SELECT Eno, Ename, Esex, Dname, Daddr FROM p"

DEPARTMENT_HEADCOUNT_SQL = _PAIRS + """
SELECT Dname, count(*) AS Number FROM p WHERE Esex = 'M' GROUP BY Dname
"""

DEPARTMENT_MATCH_COUNT_SQL = _PAIRS + """
SELECT Dname AS name, count(*) AS count FROM p
WHERE contains(concat_ws(',', Eno, Ename, Esex, Dname, Daddr), 'M') GROUP BY Dname
"""

ROSTER_EXCEPTIONS_SQL = f"""
WITH s AS (SELECT path, line_no, {fields("value", ",")} AS f FROM staff_lines),
t AS (SELECT path, line_no, coalesce(len(f), 0) < 4 AS short, CASE WHEN len(f) >= 4 THEN f[1] END AS Eno,
             CASE WHEN len(f) >= 4 THEN f[4] END AS Dno FROM s),
d AS (SELECT f[1] AS Dno, count(*) AS n FROM (SELECT {fields("value", ",")} AS f FROM dept_lines)
      WHERE len(f) >= 3 GROUP BY ALL)
SELECT path, line_no, Eno, Dno, coalesce(n, 0) AS matches,
       CASE WHEN short THEN 'arity' WHEN n IS NULL THEN 'unknown' ELSE 'ambiguous' END AS problem
FROM t LEFT JOIN d USING (Dno) WHERE coalesce(n, 0) <> 1
"""
