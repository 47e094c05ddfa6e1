"""Stored visit totals per five minutes, brought up to date from unread messages.

The totals and the offsets up to which messages are in them are one commit, so they can't
come apart: a run that fails leaves both as they were, and its repetition counts the same
messages again. A run without new messages changes nothing.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.plans.messages import VISITS
from tidelog.plans.visits import GOOD_VISITS, parsed_visits
from tidelog.session import checkpoint_table, new_run_dir
from tidelog.sources.commits import Entry, current, new_folder, publish, read_parts
from tidelog.sources.log_files import read_unread, update_index
from tidelog.sqltext import bucket_start
from tidelog.tables import read_table

TOTALS = "bucket_start timestamp, visits long"
GROUP = "visit-counter"


def read_visit_totals(spark: SparkSession, root: str) -> DataFrame:
    """Good visit messages counted so far, per five-minute bucket of event time."""
    stored = current(spark, root).get(("visits", ""))
    return read_parts(spark, root, [stored] if stored else [], TOTALS)


def refresh_visit_totals(spark: SparkSession, root: str, log: DataFrame, until: dict[int, int] | None = None) -> DataFrame:
    """Add the unread visit messages of `log` (a table of files) to the totals in `root`.

    Returns (bucket_start, stored, added) of the buckets that changed. `until` stops each
    partition before an offset, and leaves out partitions it doesn't name.
    """
    stored = current(spark, root).get(("visits", ""))
    positions = {int(p): n for p, n in json.loads(stored.info).items()} if stored else {}
    unread = read_unread(spark, update_index(spark, root, log), VISITS, positions)
    if until is not None:
        ends = spark.createDataFrame(list(until.items()), "partition int, end long")
        unread = unread.join(F.broadcast(ends), "partition").where("offset < end").drop("end")  # a row per partition
    # rejected messages have no bucket, but are read all the same
    counts = checkpoint_table(parsed_visits(unread).groupBy("partition", "bucket_start").agg(
        F.count_if(F.col("status") == "ok").alias("added"), F.max("offset").alias("last")), spark, "new-visits")
    read = {r["partition"]: r["last"] + 1 for r in counts.groupBy("partition").agg(F.max("last").alias("last")).collect()}
    added = counts.where("added > 0").groupBy("bucket_start").agg(F.sum("added").alias("added"))
    before = read_visit_totals(spark, root)
    if read:
        folder = new_folder("visits")
        both = before.unionByName(added.withColumnRenamed("added", "visits")).groupBy("bucket_start").agg(F.sum("visits").alias("visits"))
        both.coalesce(1).write.parquet(f"{root}/{folder}")
        publish(spark, root, [Entry("visits", "", folder, json.dumps(positions | read))])
    return added.join(before, "bucket_start", "left").select("bucket_start", F.coalesce("visits", F.lit(0)).alias("stored"), "added")


def visit_totals_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count up to the offsets at which the visit counter stopped, then go on to the end
    of the log, and report the buckets that this changed."""
    root = new_run_dir(spark, "visit-totals")
    log = read_table(spark, tables_dir, "topic_log")
    ledger = read_table(spark, tables_dir, "offset_ledger").where((F.col("group_id") == GROUP) & (F.col("topic") == VISITS))
    ends = ledger.groupBy("partition").agg(F.max(F.coalesce("until_offset", "from_offset")).alias("end")).collect()
    refresh_visit_totals(spark, root, log, {r["partition"]: r["end"] for r in ends})
    return refresh_visit_totals(spark, root, log)


VISIT_TOTALS_REFRESH_SQL = GOOD_VISITS + f"""
, e AS (SELECT partition, max(coalesce(until_offset, from_offset)) AS next FROM offset_ledger
        WHERE group_id = '{GROUP}' AND topic = 'visits' GROUP BY partition)
SELECT {bucket_start("ts")} AS bucket_start, count(*) FILTER (WHERE "offset" < next) AS stored,
       count(*) FILTER (WHERE next IS NULL OR "offset" >= next) AS added
FROM l LEFT JOIN e USING (partition) WHERE ts IS NOT NULL GROUP BY 1 HAVING added > 0
"""
