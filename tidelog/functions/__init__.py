"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from tidelog.functions.envelope import unwrap_envelope
from tidelog.functions.text import field, split_fields, strict_int, text_before
from tidelog.functions.times import batch_floor, floor_minutes, minute_shape, utc_date, with_minute_time

__all__ = [
    "batch_floor",
    "field",
    "floor_minutes",
    "minute_shape",
    "split_fields",
    "strict_int",
    "text_before",
    "unwrap_envelope",
    "utc_date",
    "with_minute_time",
]
