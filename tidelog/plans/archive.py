"""Archive of the message log as decoded text rows, appending new messages.

Layout: ``<archive>/topic=<t>/day=<yyyy-mm-dd>/run=<id>/`` Parquet files plus
``<archive>/_ranges/run=<id>/``, the offset ranges each run archived per topic
partition. A run archives the messages at or above the highest recorded
offset of their partition and records its ranges last. Run ids are unique and
time-ordered, so nothing is overwritten: rows of a run that failed before
recording its ranges are ignored by readers and archived again by the next
run.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidelog.plans.messages import archive_rows, topic_log
from tidelog.streaming.batches import attempt_id

RANGES = "_ranges"


def read_ranges(spark: SparkSession, archive_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(f"{archive_dir}/{RANGES}")
    except AnalysisException:
        return None


def new_messages(log: DataFrame, ranges: DataFrame | None) -> DataFrame:
    """Messages not yet archived: at or above their partition's highest
    archived offset. One row per archived topic partition is joined."""
    if ranges is None:
        return log
    done = ranges.groupBy("topic", "partition").agg(F.max("until_offset").alias("_done"))
    return (log.join(F.broadcast(done), ["topic", "partition"], "left")
            .where(F.col("_done").isNull() | (F.col("offset") >= F.col("_done"))).drop("_done"))


def run_topic_archive(spark: SparkSession, tables_dir: str, archive_dir: str) -> dict:
    """Append the log's new messages to the archive; returns the run id and
    the number of rows it archived."""
    ranges = read_ranges(spark, archive_dir)
    run = attempt_id()
    rows = archive_rows(new_messages(topic_log(spark, tables_dir), ranges)).withColumn("run", F.lit(run))
    rows.write.mode("append").partitionBy("topic", "day", "run").parquet(archive_dir)
    # From the rows as written: only the offset column of this run's files is read.
    written = stored_rows(spark, archive_dir, rows.schema).where(F.col("run") == run)
    recorded = f"{archive_dir}/{RANGES}/run={run}"
    written.groupBy("topic", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"),
        F.count(F.lit(1)).alias("messages")).write.mode("errorifexists").parquet(recorded)
    count = spark.read.parquet(recorded).agg(F.coalesce(F.sum("messages"), F.lit(0))).first()[0]
    return {"run": run, "archived": count}


def stored_rows(spark: SparkSession, archive_dir: str, schema: StructType) -> DataFrame:
    """Rows of all runs; folders whose name begins with '_' are no data to Spark."""
    return spark.read.schema(schema).parquet(archive_dir)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Archived rows of the runs whose ranges were recorded."""
    ranges = read_ranges(spark, archive_dir)
    stored = spark.read.option("basePath", archive_dir).parquet(f"{archive_dir}/topic=*")
    if ranges is None:
        return stored.limit(0)
    done = ranges.select("run").distinct()
    return stored.join(done, "run", "left_semi").select(
        "topic", "partition", "offset", "key_text", "value_text", "timestamp", "day")
