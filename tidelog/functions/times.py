"""Minute-precision event times written as text, and time buckets.

Event times arrive as ``yyyy/M/d H:mm`` (visits) or ``yyyy-M-d H:mm``
(actions): a four-digit year and one- or two-digit month, day, hour and
minute, no seconds. A time is valid only if it names a real date and time,
read as UTC. Buckets are five minutes counted from midnight. Labels are built
from the parsed parts, so they do not depend on the session time zone.

The parsed parts are added as a column of their own before anything reads
them, so the text is matched and split once per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
BUCKET_MINUTES = 5


def minute_shape(date_sep: str) -> str:
    """Regular expression of the accepted minute-time text."""
    sep = "/" if date_sep == "/" else "-"
    return rf"^[0-9]{{4}}{sep}[0-9]{{1,2}}{sep}[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}\z"


def with_minute_time(df: DataFrame, text: Column, date_sep: str | None, ts: str,
                     bucket_start: str | None = None, bucket_label: str | None = None,
                     shape_ok: Column | None = None) -> DataFrame:
    """Add ``ts`` (UTC timestamp of the text, null unless valid) and
    optionally ``bucket_start`` and ``bucket_label`` (``yyyy{sep}MM{sep}dd
    H:mm``, hour not padded). ``shape_ok`` replaces the shape test when the
    accepted separator depends on the row."""
    ok = shape_ok if shape_ok is not None else text.rlike(minute_shape(date_sep))
    # Separators become commas first: a one-character split needs no regular
    # expression per row, and the replacement pattern is compiled once.
    digits = F.split(F.regexp_replace(text, "[/: -]", ","), ",")
    staged = df.withColumn("_mt_parts", F.when(ok, F.transform(digits, lambda s: s.cast("int"))))
    p = F.col("_mt_parts")
    staged = staged.withColumn(ts, F.try_make_timestamp(p[0], p[1], p[2], p[3], p[4], F.lit(0),
                                                        F.lit("UTC")))
    if bucket_start:
        staged = staged.withColumn(bucket_start, floor_minutes(F.col(ts), BUCKET_MINUTES))
    if bucket_label:
        sep = date_sep or "/"
        fmt = f"%04d{sep}%02d{sep}%02d %d:%02d"
        label = F.format_string(fmt, p[0], p[1], p[2], p[3], p[4] - p[4] % BUCKET_MINUTES)
        staged = staged.withColumn(bucket_label, F.when(F.col(ts).isNotNull(), label))
    return staged.drop("_mt_parts")


def batch_floor(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long interval since the epoch holding ``ts``."""
    micros = F.unix_micros(ts)
    width = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(width)))


def floor_minutes(ts: Column, minutes: int) -> Column:
    """``ts`` floored to ``minutes`` since the epoch (equal to floors from
    midnight when ``minutes`` divides a day)."""
    return batch_floor(ts, minutes * 60)


def utc_date(ts: Column) -> Column:
    """Calendar date of ``ts`` in UTC, whatever the session time zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int")
    return F.date_from_unix_date(days)
