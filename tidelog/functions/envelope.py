"""JSON envelopes around message payloads.

A connector wraps each line as ``{"schema": ..., "payload": "<line>"}``. A
message is unwrapped only when its value decodes to at least ten characters,
is a JSON object, and its ``payload`` is a JSON string. Shorter values are
``short`` and never parsed; anything else is ``invalid``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_ENVELOPE_CHARS = 10


def unwrap_envelope(df: DataFrame, value: str = "value", status: str = "envelope_status",
                    payload: str = "payload") -> DataFrame:
    """Add ``status`` ('ok', 'short', 'invalid') and ``payload`` (the
    unescaped payload text for 'ok', else null) from a binary or string
    ``value`` column."""
    text = F.col(value).cast("string")
    parsed = df.withColumn("_env_text", text).withColumn(
        "_env",
        F.when(F.char_length("_env_text") >= MIN_ENVELOPE_CHARS,
               F.from_json(F.concat(F.lit("["), "_env_text", F.lit("]")), "array<struct<payload: variant>>",
                           {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})),
    )
    # read as an array, so that text after the object, or a second object, is seen
    alone = (F.size("_env") == 1) & F.col("_env_text").rlike(r"\}\s*\z")
    parsed = parsed.withColumn("_env", F.when(alone, F.get("_env", F.lit(0))))
    is_string = F.schema_of_variant(F.col("_env.payload")) == F.lit("STRING")
    state = (
        F.when(F.col("_env_text").isNull(), F.lit("invalid"))
        .when(F.char_length("_env_text") < MIN_ENVELOPE_CHARS, F.lit("short"))
        .when(F.coalesce(is_string, F.lit(False)), F.lit("ok"))
        .otherwise(F.lit("invalid"))
    )
    return (
        parsed.withColumn(status, state)
        .withColumn(payload, F.when(F.col(status) == "ok",
                                    F.variant_get(F.col("_env.payload"), "$", "string")))
        .drop("_env", "_env_text")
    )


def decode_utf8(col: str) -> Column:
    """Binary column decoded as UTF-8 text; null stays null."""
    return F.col(col).cast("string")
