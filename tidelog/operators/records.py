"""Delimited records with a status per line.

Each parser keeps the identifying columns of its input and adds typed fields
plus ``status``: 'ok', 'arity' (too few or a wrong number of fields) or
'invalid' (a field that must be an integer or a time is not). Typed fields are
null unless the status allows them. Fields keep spaces and case; an empty
field is '' and never null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidelog.functions.text import field, split_fields, strict_int, text_before
from tidelog.functions.times import with_minute_time

STAFF_FIELDS = ("Eno", "Ename", "Esex", "Dno")
DEPT_FIELDS = ("Dno", "Dname", "Daddr")


def with_fields(df: DataFrame, delimiter: str, value: str = "value",
                fields: str = "fields") -> DataFrame:
    """Add the split fields of ``value`` as an array column."""
    return df.withColumn(fields, split_fields(F.col(value), delimiter))


def parse_text_record(lines: DataFrame, delimiter: str, names: Sequence[str],
                      keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """Bind fields by position to ``names`` (all text). 'arity' when the line
    has fewer fields than names; extra fields are ignored."""
    staged = with_fields(lines, delimiter)
    ok = F.size("fields") >= len(names)
    status = F.when(ok, F.lit("ok")).otherwise(F.lit("arity"))
    cols = [F.col(k) for k in keep]
    cols += [F.when(ok, field(F.col("fields"), i)).alias(n) for i, n in enumerate(names)]
    return staged.select(*cols, status.alias("status"))


def parse_staff(lines: DataFrame, keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    return parse_text_record(lines, ",", STAFF_FIELDS, keep)


def parse_departments(lines: DataFrame, keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    return parse_text_record(lines, ",", DEPT_FIELDS, keep)


def parse_people(lines: DataFrame, keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """first|last|age with a 32-bit integer age."""
    staged = with_fields(lines, "|").withColumn("_age", strict_int(F.get(F.col("fields"), 2)))
    arity_ok = F.size("fields") >= 3
    status = (F.when(~arity_ok, F.lit("arity"))
              .when(F.col("_age").isNull(), F.lit("invalid"))
              .otherwise(F.lit("ok")))
    return staged.select(
        *[F.col(k) for k in keep],
        F.when(arity_ok, field(F.col("fields"), 0)).alias("first_name"),
        F.when(arity_ok, field(F.col("fields"), 1)).alias("last_name"),
        F.when(status == "ok", F.col("_age")).alias("age"),
        status.alias("status"),
    )


def access_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the space-split fields of an access log line and the pieces the
    jobs read: ``url_text`` (field 4), ``latency`` (field 5 up to its first
    'm', as a 32-bit integer or null) and ``n_fields``."""
    staged = with_fields(df, " ", value=value)
    return (staged
            .withColumn("n_fields", F.size("fields"))
            .withColumn("url_text", field(F.col("fields"), 4))
            .withColumn("latency", strict_int(text_before(field(F.col("fields"), 5), "m")))
            .drop("fields"))


def access_status(n_fields: Column = None, url_text: Column = None,
                  latency: Column = None) -> Column:
    """'arity' below 6 fields; 'invalid' if the URL does not start with '/'
    or the latency is not an integer; else 'ok'."""
    n_fields = F.col("n_fields") if n_fields is None else n_fields
    url_text = F.col("url_text") if url_text is None else url_text
    latency = F.col("latency") if latency is None else latency
    return (F.when(n_fields < 6, F.lit("arity"))
            .when(~url_text.startswith("/") | latency.isNull(), F.lit("invalid"))
            .otherwise(F.lit("ok")))


def parse_access_log(lines: DataFrame, keep: Sequence[str] = ("path", "line_no")) -> DataFrame:
    """Typed (url, latency_ms) with a status per line."""
    staged = access_fields(lines).withColumn("status", access_status())
    ok = F.col("status") == "ok"
    return staged.select(
        *[F.col(k) for k in keep],
        F.when(ok, F.col("url_text")).alias("url"),
        F.when(ok, F.col("latency")).alias("latency_ms"),
        "status",
    )


VISIT_FIELDS = ("visitor", "account", "visit_time", "province", "city", "ip", "item")


def parse_visit_record(df: DataFrame, value: str = "value") -> DataFrame:
    """Seven comma fields, field 2 a time ``yyyy/M/d H:mm``. Adds every
    visit field (null unless 'ok'), ``bucket_start``, ``bucket`` (label
    ``yyyy/MM/dd H:mm``) and ``status``."""
    staged = with_fields(df, ",", value=value).withColumn("_n", F.size("fields"))
    staged = with_minute_time(staged, field(F.col("fields"), 2), "/", "_ts",
                              bucket_start="_bucket_start", bucket_label="_bucket")
    status = (F.when(F.col("_n").isNull() | (F.col("_n") != 7), F.lit("arity"))
              .when(F.col("_ts").isNull(), F.lit("invalid"))
              .otherwise(F.lit("ok")))
    staged = staged.withColumn("status", status)
    ok = F.col("status") == "ok"
    text_fields = {0: "visitor", 1: "account", 3: "province", 4: "city", 5: "ip", 6: "item"}
    for i, name in text_fields.items():
        staged = staged.withColumn(name, F.when(ok, field(F.col("fields"), i)))
    return (staged
            .withColumn("visit_time", F.when(ok, F.col("_ts")))
            .withColumn("bucket_start", F.when(ok, F.col("_bucket_start")))
            .withColumn("bucket", F.when(ok, F.col("_bucket")))
            .drop("fields", "_n", "_ts", "_bucket_start", "_bucket"))


def parse_action_record(df: DataFrame, value: str = "payload") -> DataFrame:
    """Three comma fields user_id,action,time with time ``yyyy-M-d H:mm``.
    Adds user_id, action, action_time, bucket_start, bucket (label
    ``yyyy-MM-dd H:mm``) and ``status`` ('arity', 'invalid' or 'ok')."""
    staged = with_fields(df, ",", value=value).withColumn("_n", F.size("fields"))
    staged = with_minute_time(staged, field(F.col("fields"), 2), "-", "_ts",
                              bucket_start="_bucket_start", bucket_label="_bucket")
    status = (F.when(F.col("_n").isNull() | (F.col("_n") != 3), F.lit("arity"))
              .when(F.col("_ts").isNull(), F.lit("invalid"))
              .otherwise(F.lit("ok")))
    staged = staged.withColumn("status", status)
    ok = F.col("status") == "ok"
    return (staged
            .withColumn("user_id", F.when(ok, field(F.col("fields"), 0)))
            .withColumn("action", F.when(ok, field(F.col("fields"), 1)))
            .withColumn("action_time", F.when(ok, F.col("_ts")))
            .withColumn("bucket_start", F.when(ok, F.col("_bucket_start")))
            .withColumn("bucket", F.when(ok, F.col("_bucket")))
            .drop("fields", "_n", "_ts", "_bucket_start", "_bucket"))


def tokens(lines: DataFrame, delimiter: str, value: str = "value",
           token: str = "token", keep: Sequence[str] = ()) -> DataFrame:
    """One row per token of each line; a line of only delimiters yields none
    and an empty line one empty token."""
    return lines.select(*keep, F.explode(split_fields(F.col(value), delimiter)).alias(token))
