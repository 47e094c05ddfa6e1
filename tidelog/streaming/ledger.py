"""Offset ledger kept by a streaming consumer, and restarting from it.

After a micro-batch's outputs succeed, the consumer records for every topic
partition it read the range [from_offset, until_offset). A restart resumes
each partition at the highest stored ``until_offset``; batch ids continue
after the last stored one. Every group and topic has a folder of its own, so
consumers sharing a ledger never hide each other's entries.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from tidelog.operators.offsets import resume_positions
from tidelog.streaming.batches import batch_folder, latest_attempts


def ledger_rows(batch_df: DataFrame, group_id: str, batch_id: int) -> DataFrame:
    return batch_df.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset")
    ).select(F.lit(group_id).alias("group_id"), "topic", "partition", "from_offset", "until_offset",
             F.lit(batch_id).cast("long").alias("batch_id"), F.current_timestamp().alias("committed_at"))


def consumer_folder(ledger_dir: str, group_id: str, topic: str) -> str:
    """The part of the ledger that one group's consumer of one topic writes."""
    name = hashlib.sha256(f"{group_id}\n{topic}".encode()).hexdigest()[:24]
    return f"{ledger_dir.rstrip('/')}/consumer=c{name}"


def record_offsets(ledger_dir: str, group_id: str, topic: str, checkpoint_dir: str, offset: int = 0):
    """An ``after_output`` callback writing the batch's ranges as a new
    attempt of its batch id (readers keep the latest attempt). ``offset`` is
    added to the stream's own batch number, see :func:`batch_id_offset`."""
    folder = consumer_folder(ledger_dir, group_id, topic)

    def record(batch_df: DataFrame, batch_id: int) -> None:
        rows = ledger_rows(batch_df, group_id, offset + batch_id).drop("batch_id")
        rows = rows.withColumn("checkpoint", F.lit(checkpoint_dir)).withColumn("stream_batch", F.lit(batch_id).cast("long"))
        rows.write.mode("errorifexists").parquet(batch_folder(folder, offset + batch_id))

    return record


def _stored(spark: SparkSession, ledger_dir: str) -> DataFrame | None:
    try:
        return latest_attempts(spark.read.parquet(ledger_dir), ["consumer", "batch_id"])
    except AnalysisException:
        return None


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame | None:
    """The stored ledger, or None before the first batch was recorded."""
    stored = _stored(spark, ledger_dir)
    return None if stored is None else stored.select(
        "group_id", "topic", "partition", "from_offset", "until_offset", "batch_id", "committed_at")


def batch_id_offset(spark: SparkSession, ledger_dir: str, group_id: str, topic: str, checkpoint_dir: str) -> int:
    """What to add to the stream's batch numbers to continue the stored ids.

    A stream restarted from its checkpoint counts on by itself and keeps its
    offset, so that a batch run again gets its old id; a new one starts after
    the group's last stored id for the topic."""
    stored = _stored(spark, ledger_dir)
    if stored is None:
        return 0
    mine = stored.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    same = F.col("checkpoint") == checkpoint_dir
    row = mine.agg(F.max("batch_id").alias("last"),
                   F.max(F.when(same, F.col("batch_id") - F.col("stream_batch"))).alias("offset")).first()
    if row["offset"] is not None:
        return int(row["offset"])
    return 0 if row["last"] is None else int(row["last"]) + 1


def unread(messages: DataFrame, ledger: DataFrame | None, log: DataFrame, group_id: str,
           topic: str) -> DataFrame:
    """Messages of ``topic`` at or above the group's resume point. The
    positions hold one row per partition of the topic, so the join to them
    is a broadcast of a partition-count-sized table."""
    msgs = messages.where(F.col("topic") == topic)
    if ledger is None:
        return msgs
    group = ledger.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    positions = resume_positions(group, log.where(F.col("topic") == topic)).select(
        "partition", "next_offset")
    return (msgs.join(F.broadcast(positions), "partition", "left")
            .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset")))
            .drop("next_offset"))
