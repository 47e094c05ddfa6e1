"""Reports on single clients and searches over the access log lines."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.text import field
from tidelog.functions.times import with_minute_time
from tidelog.operators.records import with_fields
from tidelog.session import new_run_dir
from tidelog.sources.text_index import add_lines, search_lines
from tidelog.sqltext import fields
from tidelog.tables import read_table

SPAN_MINUTES = 5
TWO_DIGIT_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}\z"
# An account's requests, one address, a path with an accent, and a fraction of a latency.
SEARCHES = ("user=1000000007", "192.0.2.17 ", "/søk/", ".5ms")


def busiest_spans(lines: DataFrame, minutes: int = SPAN_MINUTES) -> DataFrame:
    """Per client address: requests, the most within any `minutes` consecutive minutes,
    and when the first such span starts. Requests are counted per minute first, so a very
    busy client comes to the window as one row per minute."""
    f = F.col("fields")
    time = F.concat_ws(" ", field(f, 0), field(f, 1))
    request = (F.size(f) >= 6) & field(f, 4).startswith("/") & time.rlike(TWO_DIGIT_TIME)
    timed = with_minute_time(with_fields(lines, " "), time, "-", "minute", shape_ok=request)
    counts = timed.groupBy(field(f, 3).alias("client"), F.unix_seconds("minute").alias("at")).agg(
        F.count("*").alias("n")).where("at is not null")
    span = Window.partitionBy("client").orderBy("at").rangeBetween(0, minutes * 60 - 1)
    best = F.max(F.struct(F.col("in_span"), (-F.col("at")).alias("before")))
    return counts.withColumn("in_span", F.sum("n").over(span)).groupBy("client").agg(
        F.sum("n").alias("requests"), best.alias("best")).select(
        "client", "requests", F.col("best.in_span").alias("peak"), F.timestamp_seconds(-F.col("best.before")).alias("peak_start"))


def client_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The busiest five minutes of every client address."""
    return busiest_spans(read_table(spark, tables_dir, "access_lines"))


def log_search(spark: SparkSession, tables_dir: str, searches: Sequence[str] = SEARCHES) -> DataFrame:
    """Index the access log lines once, then find those that hold each text."""
    root = new_run_dir(spark, "log-search")
    add_lines(spark, root, read_table(spark, tables_dir, "access_lines"))
    return reduce(DataFrame.unionByName, [search_lines(spark, root, text) for text in searches]).select(
        "search", "path", "line_no", "position", "value")


CLIENT_BURSTS_SQL = f"""
WITH f AS (SELECT {fields("value", " ")} AS f FROM access_lines),
r AS (SELECT f[4] AS client, try_strptime(f[1] || ' ' || f[2], '%Y-%m-%d %H:%M') AS minute FROM f
      WHERE len(f) >= 6 AND f[5][1] = '/' AND regexp_full_match(f[1] || ' ' || f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}')),
c AS (SELECT client, minute, count(*) AS n FROM r WHERE minute IS NOT NULL GROUP BY ALL),
s AS (SELECT a.client, a.minute, a.n, sum(b.n) AS m FROM c a JOIN c b
      ON a.client = b.client AND b.minute >= a.minute AND b.minute < a.minute + INTERVAL 5 MINUTE GROUP BY ALL)
SELECT client, CAST(sum(n) AS BIGINT) AS requests, CAST(max(m) AS BIGINT) AS peak,
       timezone('UTC', min(minute) FILTER (WHERE m = top)) AS peak_start
FROM (SELECT *, max(m) OVER (PARTITION BY client) AS top FROM s) GROUP BY client
"""

LOG_SEARCH_SQL = f"""
SELECT search, path, line_no, CAST(strpos(value, search) AS INTEGER) AS position, value
FROM access_lines, (SELECT unnest({list(SEARCHES)}) AS search) WHERE contains(value, search)
"""
