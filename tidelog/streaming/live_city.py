"""City activity while actions and city changes both stream in.

An action counts for the city that its user had when the message arrived. Either may come
first: actions and city versions are stored as they come. A change that comes late moves
the actions after it to another city, as a count taken away and one added. The sums over
all micro-batches are therefore right whatever the order and the batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.plans import city
from tidelog.plans.keyed_store import CITY_FAMILY, CITY_QUALIFIER
from tidelog.sqltext import bucket_start
from tidelog.streaming.batches import (
    MERGE_EVERY,
    merge_batches,
    read_batches,
    read_totals,
    start_per_batch,
    summed_rows,
    write_batch,
)

# Parts of a user's actions that are looked up on their own, so that a very busy user is not
# one task's work. Every part is compared with all of the user's few city versions.
PARTS = 4
KEYS = ["bucket_start", "city"]


def _changes(cells: DataFrame, is_change: bool) -> DataFrame:
    """City versions as events; a delete leaves no city."""
    picked = cells.where((F.col("family") == CITY_FAMILY) & (F.col("qualifier") == CITY_QUALIFIER) & F.col("version").isNotNull())
    value = F.when(F.col("op") == "put", F.col("value")) if is_change else F.col("value")
    return picked.select(F.col("row_key").alias("user_id"), F.lit(None).cast("long").alias("offset"),
                         F.col("version").alias("at"), F.lit(None).cast("timestamp").alias("bucket_start"),
                         value.alias("city"), F.lit(is_change).alias("is_change"))


def moved_actions(events: DataFrame, batch_id: int, parts: int = PARTS) -> DataFrame:
    """What micro-batch `batch_id` changes in the counts per bucket and city, from the events
    of all batches up to it.

    Only users with events in the batch are looked at, and their earlier actions only if a
    city version came.
    """
    is_version = F.col("bucket_start").isNull()
    is_new = F.col("batch_id") == batch_id
    new = events.where(is_new)
    users = new.groupBy("user_id").agg(F.max(is_version).alias("changed"))
    earlier = events.where(~is_new).join(users, "user_id").where(is_version | F.col("changed")).select(*events.columns)
    part = F.when(is_version, F.sequence(F.lit(0), F.lit(parts - 1))).otherwise(
        F.array(F.pmod(F.coalesce("offset", F.lit(0)), F.lit(parts)).cast("int")))
    spread = earlier.unionByName(new).withColumn("part", F.explode(part))

    # a change goes after a stored cell of the same version, so it is the one that counts
    until = Window.partitionBy("user_id", "part").orderBy(
        "at", F.col("bucket_start").isNotNull(), "is_change", "batch_id", "city").rowsBetween(Window.unboundedPreceding, 0)

    def latest(which: Column) -> Column:
        return F.last(F.when(which, F.struct("city")), ignorenulls=True).over(until)["city"]

    found = spread.select("bucket_start", is_new.alias("new"), latest(is_version & ~is_new).alias("before"),
                          latest(is_version).alias("after")).where("bucket_start is not null")
    added = F.struct(F.col("after").alias("city"), F.lit(1).alias("n"))
    taken = F.struct(F.col("before").alias("city"), F.lit(-1).alias("n"))
    return found.where("new or not before <=> after").select(
        "bucket_start", F.inline(F.when(F.col("new"), F.array(added)).otherwise(F.array(added, taken)))).groupBy(*KEYS).agg(
        F.sum("n").alias("count")).where("count != 0")


def city_activity_live(messages: DataFrame, cells: DataFrame, changes: DataFrame, sink_dir: str, checkpoint_dir: str,
                       parts: int = PARTS, keep_ms: int | None = None,
                       merge_every: int = MERGE_EVERY, **opts) -> StreamingQuery:
    """Count actions per bucket and the city their user had, from three streams: topic
    messages, stored cells (rows at the start) and cell changes.

    The events are kept below `sink_dir`. `keep_ms` bounds them: actions are forgotten that
    long after they came in, and changes that come later no longer move them. By default
    nothing is forgotten.
    """
    # rejected messages have no user and are left out once the events are stored: a filter on
    # the outcome here would make the optimizer copy the whole parse into it, many times over
    actions = city.parsed_actions(messages.where(F.col("topic") == city.ACTIONS)).select(
        F.when(F.col("status") == "ok", F.col("user_id")).alias("user_id"), "offset", F.unix_millis("timestamp").alias("at"), "bucket_start",
        F.lit(None).cast("string").alias("city"), F.lit(False).alias("is_change"))
    events = actions.unionByName(_changes(cells, False)).unionByName(_changes(changes, True))
    events_dir = f"{sink_dir}/_events"

    def kept(rows: DataFrame, batch_id: int) -> DataFrame:
        rows = rows.where("user_id is not null")
        if keep_ms is None:
            return rows
        age = F.unix_millis(F.current_timestamp()) - F.col("came")
        return rows.where(F.col("bucket_start").isNull() | (F.col("batch_id") == batch_id) | (age < keep_ms))

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        spark = batch.sparkSession
        if batch_id and batch_id % merge_every == 0:
            merge_batches(spark, sink_dir, batch_id, lambda rows: summed_rows(rows, KEYS, "count"))
            merge_batches(spark, events_dir, batch_id, lambda rows: kept(rows, batch_id))
        write_batch(batch.withColumn("came", F.unix_millis(F.current_timestamp())), events_dir, batch_id)
        return moved_actions(kept(read_batches(spark, events_dir, batch_id + 1), batch_id), batch_id, parts)

    return start_per_batch(events, per_batch, sink_dir, checkpoint_dir, **opts)


def read_live_city(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Actions per bucket and city after the last micro-batch."""
    return read_totals(spark, sink_dir, KEYS, "count").where("count != 0")


# Expected result as DuckDB SQL over topic_log, cells and cell_changes.
CITY_ACTIVITY_LIVE_SQL = city.GOOD_ACTIONS + f"""
, v AS (SELECT row_key AS user_id, version, 0 AS change, value FROM cells WHERE family = 'info' AND qualifier = 'city'
        UNION ALL SELECT row_key, version, 1, CASE WHEN op = 'put' THEN value END FROM cell_changes
        WHERE family = 'info' AND qualifier = 'city'),
x AS (SELECT g.*, (SELECT max(struct_pack(version := v.version, change := v.change, value := v.value)) FROM v
                   WHERE v.user_id = g.user_id AND v.version <= epoch_ms(g.timestamp)).value AS city FROM good g)
SELECT {bucket_start("ts")} AS bucket_start, city, count(*) AS count FROM x GROUP BY ALL
"""
