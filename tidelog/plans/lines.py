"""Counts over line streams: words, comma tokens and visit buckets.

In the stream jobs every file (path) is one micro-batch. The per-batch
results here are the same counts grouped by path, and the running results
the counts over all lines; the streaming runners in ``tidelog.streaming``
produce them incrementally.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.text import field, split_fields
from tidelog.functions.times import with_minute_time
from tidelog.operators.records import tokens
from tidelog.tables import read_table
from tidelog.sqltext import bucket_label, fields, minute_time

NAN_LABEL = "NAN"


def word_counts(lines: DataFrame, delimiter: str = " ", token: str = "word",
                by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each token, optionally per ``by`` columns."""
    toks = tokens(lines, delimiter, token=token, keep=list(by))
    return toks.groupBy(*by, token).agg(F.count(F.lit(1)).alias("count"))


def with_visit_bucket(lines: DataFrame, value: str = "value") -> DataFrame:
    """Add ``bucket``: the label 'yyyy/MM/dd H:mm' of a received visit line
    (time in field 2, field count not checked), or 'NAN'."""
    staged = lines.withColumn("_fields", split_fields(F.col(value), ","))
    staged = with_minute_time(staged, field(F.col("_fields"), 2), "/", "_ts", bucket_label="_label")
    return staged.withColumn("bucket", F.coalesce("_label", F.lit(NAN_LABEL))).drop(
        "_fields", "_ts", "_label")


def visit_counts(lines: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    return with_visit_bucket(lines).groupBy(*by, "bucket").agg(F.count(F.lit(1)).alias("count"))


def _words(spark, tables_dir):
    return read_table(spark, tables_dir, "word_lines")


def stream_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(_words(spark, tables_dir), " ", "word", by=("path",))


def stream_word_count_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(_words(spark, tables_dir), " ", "word")


def stream_field_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(_words(spark, tables_dir), ",", "token", by=("path",))


def stream_field_count_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return word_counts(_words(spark, tables_dir), ",", "token")


def stream_visit_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_counts(read_table(spark, tables_dir, "visit_lines"), by=("path",))


def stream_visit_count_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visit_counts(read_table(spark, tables_dir, "visit_lines"))


_WORDS = "(SELECT path, unnest({f}) AS tok FROM word_lines)"

# Expected results as DuckDB SQL over word_lines and visit_lines.
STREAM_WORD_COUNT_SQL = f"SELECT path, tok AS word, count(*) AS count FROM {_WORDS.format(f=fields('value', ' '))} GROUP BY ALL"
STREAM_WORD_COUNT_CUMULATIVE_SQL = f"SELECT tok AS word, count(*) AS count FROM {_WORDS.format(f=fields('value', ' '))} GROUP BY ALL"
STREAM_FIELD_COUNT_SQL = f"SELECT path, tok AS token, count(*) AS count FROM {_WORDS.format(f=fields('value', ','))} GROUP BY ALL"
STREAM_FIELD_COUNT_CUMULATIVE_SQL = f"SELECT tok AS token, count(*) AS count FROM {_WORDS.format(f=fields('value', ','))} GROUP BY ALL"

_VISIT_BUCKETS = f"""
WITH s AS (SELECT path, {fields("value", ",")} AS f FROM visit_lines),
t AS (SELECT path, {minute_time("f[3]", "/")} AS ts FROM s),
b AS (SELECT path, coalesce({bucket_label("ts", "/")}, 'NAN') AS bucket FROM t)
"""
STREAM_VISIT_COUNT_SQL = _VISIT_BUCKETS + "SELECT path, bucket, count(*) AS count FROM b GROUP BY ALL"
STREAM_VISIT_COUNT_CUMULATIVE_SQL = _VISIT_BUCKETS + "SELECT bucket, count(*) AS count FROM b GROUP BY ALL"
