"""Loading the input tables by name, with declared schemas.

Every input has a fixed schema; nothing is inferred. Reading with the
declared schema keeps column pruning and filter pushdown at the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Files read as lines: one row per line, (path, line_no) identifies it.
LINES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

# Messages as a broker source delivers them.
TOPIC_LOG = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# Stored consumer offsets, one row per batch and partition.
OFFSET_LEDGER = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("from_offset", T.LongType()),
    T.StructField("until_offset", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("committed_at", T.TimestampType()),
])

# One row per stored cell version of the keyed store.
CELLS = T.StructType([
    T.StructField("row_key", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("version", T.LongType()),
])

# A change feed for cells: puts and deletes.
CELL_CHANGES = T.StructType(CELLS.fields + [T.StructField("op", T.StringType())])

SCHEMAS = {
    "dept_lines": LINES,
    "staff_lines": LINES,
    "people_lines": LINES,
    "access_lines": LINES,
    "word_lines": LINES,
    "visit_lines": LINES,
    "topic_log": TOPIC_LOG,
    "offset_ledger": OFFSET_LEDGER,
    "cells": CELLS,
    "cell_changes": CELL_CHANGES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))
