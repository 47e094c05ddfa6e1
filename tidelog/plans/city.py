"""City activity: user actions per five-minute bucket and the user's city.

Action messages unwrap to ``user_id,action,yyyy-M-d H:mm``. The city comes
from the keyed store (newest info:city of the row key equal to the user).
Actions are first counted per (bucket, user) -- per micro-batch where
batches matter -- and only those partial counts are joined to the city
dimension, so the join carries at most one row per user and bucket and a
hot user adds no skew. The dimension is joined without a hint: adaptive
execution broadcasts it only when its measured size is under the broadcast
threshold and otherwise keeps a shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.times import batch_floor
from tidelog.operators.asof import asof_lookup
from tidelog.operators.keyed import rows_to_cells
from tidelog.operators.records import parse_action_record
from tidelog.plans.keyed_store import CITY_FAMILY, CITY_QUALIFIER, city_dimension
from tidelog.plans.messages import ACTIONS, topic_log, unwrapped
from tidelog.tables import read_table
from tidelog.sqltext import batch_start, bucket_label, bucket_start, envelope_payload, envelope_status, fields, minute_time, utc

BATCH_SECONDS = 10
# log2 of the sketch size: relative standard error about 0.8%, exact while small.
SKETCH_LG_K = 14
ACTION_COLUMNS = ["partition", "offset", "user_id", "action", "action_time", "status"]


def parsed_actions(log: DataFrame) -> DataFrame:
    """Action messages with parsed fields and a combined ``status``."""
    msgs = parse_action_record(unwrapped(log), value="payload")
    return msgs.withColumn("status", F.when(F.col("envelope_status") != "ok", F.col("envelope_status"))
                           .otherwise(F.col("status")))


def actions_per_user(log: DataFrame, by: list | None = None) -> DataFrame:
    """Good actions counted per (by..., bucket, bucket_start, user_id).

    Rejects carry null fields and fall into one group per map task, which is
    dropped after the aggregate. Filtering on the parse outcome before the
    aggregate would let the optimizer copy the whole parse into the filter."""
    msgs = parsed_actions(log)
    ok = F.col("status") == "ok"
    return (msgs.groupBy(*(by or []), "bucket", "bucket_start", "user_id")
            .agg(F.count(F.when(ok, 1)).alias("_n")).where(F.col("_n") > 0))


def sketch_key(col: str):
    """Text fed to a distinct-count sketch: prefixed, so that the empty text
    (which sketches skip) still counts as one value."""
    return F.concat(F.lit("k:"), F.col(col))


def row_key(bucket: str = "bucket", city: str = "city"):
    """'bucket city', with the text 'null' for a missing city."""
    return F.concat_ws(" ", F.col(bucket), F.coalesce(F.col(city), F.lit("null")))


def counts_with_city(per_user: DataFrame, dimension: DataFrame, by: list[str]) -> DataFrame:
    """Actions per (by..., bucket, city): the per-user counts are enriched
    with the city and summed."""
    enriched = per_user.join(dimension, "user_id", "left")
    return (enriched.groupBy(*by, "bucket", "city").agg(F.sum("_n").cast("long").alias("count"))
            .withColumn("row_key", row_key()))


def batch_city_counts(log: DataFrame, dimension: DataFrame,
                      batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    per_user = actions_per_user(log, [batch_floor(F.col("timestamp"), batch_seconds).alias("batch_start")])
    return counts_with_city(per_user, dimension, ["batch_start"]).select(
        "batch_start", "row_key", "bucket", "city", "count")


def rejected_actions(log: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    """Messages per interval that are no usable action, by the reason. Good
    ones are left out after the aggregate, not by a filter on the parsing."""
    return parsed_actions(log).groupBy(
        batch_floor(F.col("timestamp"), batch_seconds).alias("batch_start"), "status").agg(
        F.count(F.when(F.col("status") != "ok", 1)).alias("rejected")).where(F.col("rejected") > 0)


def _inputs(spark, tables_dir):
    log = topic_log(spark, tables_dir, ACTIONS)
    dimension = city_dimension(read_table(spark, tables_dir, "cells"))
    return log, dimension


def action_reject_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Action messages that the city activity stream rejects, per micro-batch and reason."""
    rejected = rejected_actions(topic_log(spark, tables_dir, ACTIONS))
    return rejected.withColumnsRenamed({"status": "reason", "rejected": "count"})


def action_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed action rows with status 'ok', 'short', 'invalid' or 'arity'."""
    return parsed_actions(topic_log(spark, tables_dir, ACTIONS)).select(*ACTION_COLUMNS)


def city_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per 10-second micro-batch: actions per bucket and city."""
    return batch_city_counts(*_inputs(spark, tables_dir))


def city_activity_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, dimension = _inputs(spark, tables_dir)
    return counts_with_city(actions_per_user(log), dimension, by=[]).select(
        "row_key", "bucket", "city", "count")


def city_activity_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    log, dimension = _inputs(spark, tables_dir)
    pairs = actions_per_user(log).select("bucket", "user_id")
    enriched = pairs.join(dimension, "user_id", "left")
    return (enriched.groupBy("bucket", "city").agg(F.count(F.lit(1)).alias("users"))
            .withColumn("row_key", row_key()).select("row_key", "bucket", "city", "users"))


def stored_counts(batch_counts: DataFrame) -> DataFrame:
    """Keyed table after storing each batch's counts in batch order: the
    count of the latest batch holding each row key."""
    # max_by keeps a fixed-width buffer, so the aggregate stays a hash aggregate.
    newest = batch_counts.groupBy("row_key").agg(
        F.max_by("count", "batch_start").alias("_count"), F.max("batch_start").alias("batch_start"))
    return newest.select(
        "row_key", F.lit(CITY_FAMILY).alias("family"), F.lit(CITY_QUALIFIER).alias("qualifier"),
        F.col("_count").cast("string").alias("value"), "batch_start")


def city_activity_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_counts(city_activity(spark, tables_dir))


def count_cells(counts: DataFrame, version: str | None = None) -> DataFrame:
    """Counts as cells (row_key, info, city) holding the count as text."""
    return rows_to_cells(counts, "row_key", CITY_FAMILY, CITY_QUALIFIER, "count", version)


def city_activity_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actions per bucket and the city the user had when the message arrived:
    newest info:city version not above the message time in milliseconds.
    Actions are first counted per (user, bucket, arrival millisecond)."""
    log = topic_log(spark, tables_dir, ACTIONS)
    actions = actions_per_user(log, [F.unix_millis("timestamp").alias("msg_ms")])
    cells = read_table(spark, tables_dir, "cells").where(
        (F.col("family") == CITY_FAMILY) & (F.col("qualifier") == CITY_QUALIFIER))
    located = asof_lookup(actions, cells, key="user_id", fact_ms="msg_ms",
                          version_key="row_key", version_ms="version", value="value", result="city")
    return located.groupBy("bucket_start", "city").agg(F.sum("_n").cast("long").alias("count"))


def approx_city_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per bucket and city, from mergeable sketches.
    Actions are joined to the city and sketched as they are: no step makes
    distinct (bucket, user) pairs. Rejects carry no user and form one group,
    dropped after the aggregate."""
    log, dimension = _inputs(spark, tables_dir)
    enriched = parsed_actions(log).select("bucket_start", "user_id").join(dimension, "user_id", "left")
    return enriched.groupBy("bucket_start", "city").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(sketch_key("user_id"), SKETCH_LG_K))
        .cast("double").alias("users")).where(F.col("users") > 0)


LATE_DELAY_MINUTES = 10


def city_activity_late_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition and five-minute event-time bucket of the action
    stream: good messages, how many arrived more than the watermark delay
    (ten minutes) after their event time, how many arrived before it, and the
    largest arrival delay in seconds. Sizes a watermark from the data: the
    late share is what a stream with that delay would drop."""
    return late_arrivals(topic_log(spark, tables_dir, ACTIONS))


def late_arrivals(log: DataFrame, delay_minutes: int = LATE_DELAY_MINUTES) -> DataFrame:
    """(partition, bucket_start, messages, late, early, max_delay_seconds)
    over action messages; the same aggregate runs on a batch table or, with
    running state, on a stream."""
    msgs = parsed_actions(log)
    ok = F.col("status") == "ok"
    delay = F.unix_micros("timestamp") - F.unix_micros("action_time")
    counts = msgs.groupBy("partition", "bucket_start").agg(
        F.count(F.when(ok, 1)).alias("messages"),
        F.count(F.when(ok & (delay > delay_minutes * 60 * 1_000_000), 1)).alias("late"),
        F.count(F.when(ok & (delay < 0), 1)).alias("early"),
        (F.max(F.when(ok, delay)) / 1_000_000).alias("max_delay_seconds"))
    return counts.where(F.col("messages") > 0)

GOOD_ACTIONS = f"""
WITH m AS (SELECT partition, "offset", timestamp, {envelope_status("value")} AS env,
                  {envelope_payload("value")} AS payload FROM topic_log WHERE topic = 'actions'),
p AS (SELECT *, {fields("payload", ",")} AS f FROM m),
a AS (SELECT *, CASE WHEN env = 'ok' AND len(f) = 3 THEN {minute_time("f[3]", "-")} END AS ts FROM p),
good AS (SELECT partition, "offset", timestamp, f[1] AS user_id, ts FROM a WHERE ts IS NOT NULL),
city AS (SELECT row_key AS user_id, arg_max_null(value, version) AS city FROM cells
         WHERE family = 'info' AND qualifier = 'city' GROUP BY row_key),
e AS (SELECT g.*, c.city, {bucket_label("g.ts", "-")} AS bucket FROM good g LEFT JOIN city c USING (user_id))
"""

# Expected results as DuckDB SQL over topic_log and cells.
ACTION_LOAD_SQL = f"""
WITH m AS (SELECT partition, "offset", {envelope_status("value")} AS env,
                  {envelope_payload("value")} AS payload FROM topic_log WHERE topic = 'actions'),
p AS (SELECT *, {fields("payload", ",")} AS f FROM m),
s AS (SELECT *, CASE WHEN env <> 'ok' THEN env WHEN len(f) <> 3 THEN 'arity'
                     WHEN {minute_time("f[3]", "-")} IS NULL THEN 'invalid' ELSE 'ok' END AS status FROM p)
SELECT partition, "offset", CASE WHEN status = 'ok' THEN f[1] END AS user_id,
       CASE WHEN status = 'ok' THEN f[2] END AS action,
       CASE WHEN status = 'ok' THEN {utc(minute_time("f[3]", "-"))} END AS action_time, status
FROM s
"""

ACTION_REJECT_BATCHES_SQL = f"""
WITH m AS (SELECT timestamp, {envelope_status("value")} AS env, {envelope_payload("value")} AS payload
           FROM topic_log WHERE topic = 'actions'),
p AS (SELECT *, {fields("payload", ",")} AS f FROM m),
s AS (SELECT timestamp, CASE WHEN env <> 'ok' THEN env WHEN len(f) <> 3 THEN 'arity'
                             WHEN {minute_time("f[3]", "-")} IS NULL THEN 'invalid' END AS reason FROM p)
SELECT {batch_start("timestamp", 10)} AS batch_start, reason, count(*) AS count
FROM s WHERE reason IS NOT NULL GROUP BY ALL
"""

CITY_ACTIVITY_SQL = GOOD_ACTIONS + f"""
SELECT {batch_start("timestamp", 10)} AS batch_start, bucket || ' ' || coalesce(city, 'null') AS row_key,
       bucket, city, count(*) AS count FROM e GROUP BY ALL
"""

CITY_ACTIVITY_CUMULATIVE_SQL = GOOD_ACTIONS + """
SELECT bucket || ' ' || coalesce(city, 'null') AS row_key, bucket, city, count(*) AS count FROM e GROUP BY ALL
"""

CITY_ACTIVITY_DISTINCT_USERS_SQL = GOOD_ACTIONS + """
SELECT bucket || ' ' || coalesce(city, 'null') AS row_key, bucket, city, count(DISTINCT user_id) AS users
FROM e GROUP BY ALL
"""

CITY_ACTIVITY_STORE_SQL = GOOD_ACTIONS + f"""
, b AS (SELECT {batch_start("timestamp", 10)} AS batch_start, bucket || ' ' || coalesce(city, 'null') AS row_key,
               count(*) AS n FROM e GROUP BY ALL)
SELECT row_key, 'info' AS family, 'city' AS qualifier, CAST(arg_max(n, batch_start) AS VARCHAR) AS value,
       max(batch_start) AS batch_start FROM b GROUP BY row_key
"""

CITY_ACTIVITY_ASOF_SQL = GOOD_ACTIONS + f"""
, v AS (SELECT row_key AS user_id, version, value FROM cells WHERE family = 'info' AND qualifier = 'city'),
x AS (SELECT g.*, (SELECT arg_max(v.value, v.version) FROM v
                    WHERE v.user_id = g.user_id AND v.version <= epoch_ms(g.timestamp)) AS city FROM good g)
SELECT {bucket_start("ts")} AS bucket_start, city, count(*) AS count FROM x GROUP BY ALL
"""

CITY_ACTIVITY_LATE_REPORT_SQL = GOOD_ACTIONS + f"""
, d AS (SELECT partition, {bucket_start("ts")} AS bucket_start,
               epoch_us(timestamp) - epoch_us(ts) AS delay FROM good)
SELECT partition, bucket_start, count(*) AS messages, count(*) FILTER (WHERE delay > 600000000) AS late,
       count(*) FILTER (WHERE delay < 0) AS early, max(delay) / 1000000 AS max_delay_seconds
FROM d GROUP BY ALL
"""
