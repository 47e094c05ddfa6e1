"""People listed as 'last first' with their age, sorted by that name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.operators.ordering import global_rank
from tidelog.operators.records import parse_people
from tidelog.sources.sinks import write_parquet
from tidelog.tables import read_table
from tidelog.sqltext import fields, int32, minute_time, utc


def people_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_people(read_table(spark, tables_dir, "people_lines"))


def sort_people(people: DataFrame) -> DataFrame:
    """(rank, name, age) of accepted rows, ranked by name in code point order
    (Spark compares strings as UTF-8 bytes, which is code point order), ties
    by age. Rows equal in both are interchangeable; the line's place in its
    file breaks the tie only so that the range partitioner can split a name
    shared by many rows instead of sending all of them to one task."""
    named = people.where(F.col("status") == "ok").select(
        F.concat_ws(" ", "last_name", "first_name").alias("name"), "age", "path", "line_no")
    return global_rank(named, ["name", "age", "path", "line_no"]).select("rank", "name", "age")


def sorted_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sort_people(people_table(spark, tables_dir))


def run_sorted_people(spark: SparkSession, tables_dir: str, out_path: str) -> dict:
    people = people_table(spark, tables_dir)
    write_parquet(sort_people(people).orderBy("rank"), out_path)
    return {"rejected": people.where(F.col("status") != "ok").count()}


# Expected result as DuckDB SQL over people_lines.
SORTED_PEOPLE_SQL = f"""
WITH s AS (SELECT {fields('value', '|')} AS f FROM people_lines),
t AS (SELECT f[2] || ' ' || f[1] AS name, {int32('f[3]')} AS age FROM s WHERE len(f) >= 3)
SELECT row_number() OVER (ORDER BY name, age) AS rank, name, age FROM t WHERE age IS NOT NULL
"""
