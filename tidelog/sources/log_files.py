"""Message logs kept in files, read from stored offsets on.

An index holds the offset range of every topic partition in every file, so that a
consumer that goes on from its stored offsets opens only files with unread messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.sources.commits import Entry, current, new_folder, publish, read_parts
from tidelog.tables import TOPIC_LOG

RANGES = "file string, topic string, partition int, first long, last long"


def offset_ranges(log: DataFrame) -> DataFrame:
    """First and last offset of each topic partition in each file; reads no message."""
    return log.groupBy(F.col("_metadata.file_path").alias("file"), "topic", "partition").agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"))


def update_index(spark: SparkSession, root: str, log: DataFrame) -> DataFrame:
    """The index of the log's files, kept below `root`; only new files are looked into."""
    parts = [e for e in current(spark, root).values() if e.name == "offset-index"]
    known = {r["file"] for r in read_parts(spark, root, parts, RANGES).select("file").distinct().collect()}
    fresh = [f for f in log.inputFiles() if f not in known]
    if fresh:
        folder = new_folder("offset-index")
        offset_ranges(spark.read.schema(TOPIC_LOG).parquet(*fresh)).coalesce(1).write.parquet(f"{root}/{folder}")
        parts.append(Entry("offset-index", folder, folder))
        publish(spark, root, parts[-1:])
    return read_parts(spark, root, parts, RANGES)


def read_unread(spark: SparkSession, index: DataFrame, topic: str, positions: dict[int, int]) -> DataFrame:
    """Messages of a topic at or above the next offset of their partition; partitions
    without one are all unread. Files that hold none of them are not opened."""
    rows = spark.createDataFrame(list(positions.items()), "partition int, next long")
    ranges = index.where(F.col("topic") == topic).join(F.broadcast(rows), "partition", "left")  # a row per partition
    files = sorted(r["file"] for r in ranges.where("next is null or last >= next").select("file").distinct().collect())
    if not files:
        return spark.createDataFrame([], TOPIC_LOG)
    log = spark.read.schema(TOPIC_LOG).parquet(*files).where(F.col("topic") == topic)
    return log.join(F.broadcast(rows), "partition", "left").where("next is null or offset >= next").select(*TOPIC_LOG.names)
