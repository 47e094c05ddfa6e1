"""Topic messages as DataFrames with the broker's columns:
key, value (binary), topic, partition, offset, timestamp."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.tables import TOPIC_LOG


def topic_stream(spark: SparkSession, bootstrap_servers: str, topics: str,
                 starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to ``topics`` (comma-separated); by default from the earliest
    offset. ``starting_offsets`` may be the JSON map built by
    :func:`starting_offsets_json`; a query checkpoint takes precedence."""
    return (spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("subscribe", topics)
            .option("startingOffsets", starting_offsets)
            .load())


def log_table_stream(spark: SparkSession, directory: str, files_per_batch: int = 1) -> DataFrame:
    """Stream a folder of Parquet files with the broker's columns, as a
    message log captured to files."""
    return (spark.readStream.schema(TOPIC_LOG).option("maxFilesPerTrigger", files_per_batch)
            .parquet(directory))


def decoded(df: DataFrame) -> DataFrame:
    """Add key_text and value_text, the UTF-8 key and value (null stays null)."""
    return (df.withColumn("key_text", F.col("key").cast("string"))
            .withColumn("value_text", F.col("value").cast("string")))


def starting_offsets_json(positions: list[tuple[str, int, int]]) -> str:
    """Broker ``startingOffsets`` JSON from (topic, partition, next_offset)
    rows, e.g. the few rows of a group's resume positions."""
    by_topic: dict[str, dict[str, int]] = {}
    for topic, partition, offset in positions:
        by_topic.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(by_topic, sort_keys=True)
