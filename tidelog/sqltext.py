"""DuckDB text for the expected-result SQL kept beside the jobs.

Each job module states the expected result of its queries as DuckDB SQL over
the input tables registered as views under their own names. These helpers
spell the shared rules once: JVM-style splitting, strict integers, minute
times, five-minute labels and envelopes.
"""

from __future__ import annotations


def fields(col: str, delimiter: str) -> str:
    """Split on a literal one-character delimiter, trailing empties dropped."""
    d = delimiter
    return (f"(CASE WHEN {col} <> '' AND rtrim({col}, '{d}') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({col}, '{d}'), '{d}') END)")


def int32(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '[+-]?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END)"


def minute_time(text: str, sep: str) -> str:
    """Naive UTC timestamp of 'yyyy{sep}M{sep}d H:mm' text, or NULL."""
    shape = f"[0-9]{{4}}{sep}[0-9]{{1,2}}{sep}[0-9]{{1,2}} [0-9]{{1,2}}:[0-9]{{1,2}}"
    return (f"(CASE WHEN regexp_full_match({text}, '{shape}') "
            f"THEN try_strptime({text}, '%Y{sep}%m{sep}%d %H:%M') END)")


def utc(ts: str) -> str:
    return f"timezone('UTC', {ts})"


def bucket_label(ts: str, sep: str) -> str:
    return f"strftime(time_bucket(INTERVAL 5 MINUTE, {ts}), '%Y{sep}%m{sep}%d %-H:%M')"


def bucket_start(ts: str) -> str:
    return utc(f"time_bucket(INTERVAL 5 MINUTE, {ts})")


def batch_start(ts: str, seconds: int) -> str:
    return f"to_timestamp((epoch_us({ts}) - epoch_us({ts}) % {seconds * 1_000_000}) // 1000000)"


def envelope_status(value: str = "value") -> str:
    text = f"decode({value})"
    return (f"(CASE WHEN {value} IS NULL THEN 'invalid' WHEN length({text}) < 10 THEN 'short' "
            f"WHEN json_valid({text}) AND json_type({text}) = 'OBJECT' "
            f"AND json_type({text}, '$.payload') = 'VARCHAR' THEN 'ok' ELSE 'invalid' END)")


def envelope_payload(value: str = "value") -> str:
    return (f"(CASE WHEN {envelope_status(value)} = 'ok' "
            f"THEN json_extract_string(decode({value}), '$.payload') END)")
