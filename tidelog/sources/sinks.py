"""Outputs. Batch writes fail when the output path already exists, so a job
never silently replaces earlier results; per-batch stream outputs overwrite
their own ``batch_id`` folder, which makes a re-run micro-batch idempotent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Spark's built-in Avro source, addressed by class name.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").format(AVRO_FORMAT).save(path)


def read_avro(spark, path: str) -> DataFrame:
    return spark.read.format(AVRO_FORMAT).load(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  mode: str = "errorifexists") -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_bucketed(df: DataFrame, table: str, key: str, buckets: int) -> None:
    """Save a catalog table stored by a hash of ``key``. Tables stored by the same key
    over the same number of buckets join without moving a row."""
    df.write.mode("errorifexists").bucketBy(buckets, key).sortBy(key).saveAsTable(table)


def pair_lines(df: DataFrame, left: str, right: str) -> DataFrame:
    """Each row as the text line '(left,right)'."""
    return df.select(F.format_string("(%s,%s)", F.col(left).cast("string"),
                                     F.col(right).cast("string")).alias("value"))


def write_pair_text(df: DataFrame, left: str, right: str, path: str) -> None:
    """Write one text line '(left,right)' per row to the output folder."""
    pair_lines(df, left, right).write.mode("errorifexists").text(path)


def write_quarantine(rejects: DataFrame, path: str) -> None:
    """Rejected lines or messages, with their identifying columns and status."""
    rejects.write.mode("errorifexists").parquet(path)


def show_batch(df: DataFrame, rows: int = 10) -> None:
    """Print the first rows of a (persisted) micro-batch result."""
    df.show(rows, truncate=False)


def topic_messages(df: DataFrame, key: str, value: str) -> DataFrame:
    """Rows as broker messages: UTF-8 ``key`` and ``value`` bytes."""
    return df.select(F.col(key).cast("string").cast("binary").alias("key"),
                     F.col(value).cast("string").cast("binary").alias("value"))


def publish(df: DataFrame, bootstrap_servers: str, topic: str, acks: str = "1") -> None:
    """Publish ``key``/``value`` rows to a topic with leader acknowledgement."""
    (df.write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.acks", acks)
     .option("topic", topic)
     .save())
