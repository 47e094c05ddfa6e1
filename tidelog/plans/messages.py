"""Enveloped topic messages: unwrapping, parse outcomes, archive rows.

Shared by every topic job: a message is unwrapped (see
``tidelog.functions.envelope``), then its payload line is parsed by the
topic's record format. ``with_message_status`` combines both outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.envelope import unwrap_envelope
from tidelog.functions.text import field, split_fields, strict_int, text_before
from tidelog.functions.times import batch_floor, minute_shape, utc_date, with_minute_time
from tidelog.tables import read_table
from tidelog.sqltext import envelope_payload, envelope_status, fields, int32, minute_time

VISITS, ACTIONS, ACCESS = "visits", "actions", "access"


def topic_log(spark: SparkSession, tables_dir: str, topic: str | None = None) -> DataFrame:
    """Messages (of one topic) ready for envelope parsing."""
    log = read_table(spark, tables_dir, "topic_log")
    return log if topic is None else log.where(F.col("topic") == topic)


def unwrapped(log: DataFrame) -> DataFrame:
    """Messages with envelope ``envelope_status`` and ``payload``."""
    return unwrap_envelope(log)


def with_message_status(msgs: DataFrame, keep_parsed: bool = False) -> DataFrame:
    """Add ``status``: the envelope outcome, else the payload outcome for the
    message's topic -- 'arity' for a wrong field count (visits exactly 7
    comma fields, actions exactly 3, access at least 6 space fields),
    'invalid' for a bad time (visits 'yyyy/M/d H:mm', actions
    'yyyy-M-d H:mm') or a non-integer access latency, else 'ok'. With
    ``keep_parsed``, also ``fields``, ``event_time`` and ``latency_ms``."""
    topic = F.col("topic")
    staged = msgs.withColumn("_fields", F.when(topic == ACCESS, split_fields(F.col("payload"), " "))
                             .otherwise(split_fields(F.col("payload"), ",")))
    time_text = field(F.col("_fields"), 2)
    shape_ok = (F.when(topic == VISITS, time_text.rlike(minute_shape("/")))
                .when(topic == ACTIONS, time_text.rlike(minute_shape("-"))))
    staged = with_minute_time(staged, time_text, None, "_ts", shape_ok=shape_ok)
    n = F.size("_fields")
    latency = strict_int(text_before(field(F.col("_fields"), 5), "m"))
    payload_status = (
        F.when(topic == VISITS, F.when(n != 7, "arity").when(F.col("_ts").isNull(), "invalid")
               .otherwise("ok"))
        .when(topic == ACTIONS, F.when(n != 3, "arity").when(F.col("_ts").isNull(), "invalid")
              .otherwise("ok"))
        .when(topic == ACCESS, F.when(n < 6, "arity").when(latency.isNull(), "invalid")
              .otherwise("ok"))
        .otherwise(F.lit("ok")))
    status = F.when(F.col("envelope_status") != "ok", F.col("envelope_status")).otherwise(payload_status)
    staged = staged.withColumn("status", status)
    if keep_parsed:
        return staged.withColumn("latency_ms", latency).withColumnsRenamed({"_fields": "fields", "_ts": "event_time"})
    return staged.drop("_fields", "_ts")


def envelope_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payload line and envelope status of every message."""
    return unwrapped(topic_log(spark, tables_dir)).select(
        "topic", "partition", "offset", F.col("key").cast("string").alias("key_text"),
        "payload", F.col("envelope_status").alias("status"))


def envelope_reject_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages per topic and parse outcome."""
    msgs = with_message_status(unwrapped(topic_log(spark, tables_dir)))
    return msgs.groupBy("topic", "status").agg(F.count(F.lit(1)).alias("count"))


def archive_rows(log: DataFrame) -> DataFrame:
    """Decoded archive rows: key and value text, timestamp and its UTC day."""
    return log.select("topic", "partition", "offset",
                      F.col("key").cast("string").alias("key_text"),
                      F.col("value").cast("string").alias("value_text"),
                      "timestamp", utc_date(F.col("timestamp")).alias("day"))


def topic_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows a first archive run writes: every message, decoded."""
    return archive_rows(topic_log(spark, tables_dir))


_STATUS = envelope_status("value")
_PAYLOAD = envelope_payload("value")


def redelivery_counts(log: DataFrame) -> DataFrame:
    """Per (topic, partition): messages, distinct_messages (distinct key and
    value pairs, a null key or value counting as one value) and redelivered,
    the messages that repeat an earlier one's key and value. A producer
    retry or a consumer replay shows up here; a consumer that needs each
    message once keeps the first offset of each pair.

    Both levels are partial aggregates: map tasks combine copies of a pair
    before the shuffle, so a hot key spreads over its distinct values. Keys
    and values are shuffled as SHA-256 digests, whatever their length."""
    digests = [F.unhex(F.sha2(c, 256)).alias(c) for c in ("key", "value")]
    pairs = log.groupBy("topic", "partition", *digests).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy("topic", "partition").agg(
        F.sum("_n").alias("messages"), F.count(F.lit(1)).alias("distinct_messages")).withColumn(
        "redelivered", F.col("messages") - F.col("distinct_messages"))


def first_deliveries(log: DataFrame) -> DataFrame:
    """The messages that do not repeat an earlier message's key and value in
    their topic partition: per (topic, partition, key, value), the first
    offset and its broker timestamp. One partial aggregate: copies combine
    map-side, so a hot pair never gathers in one task, and the key and value
    come out as the grouping keys, so nothing is joined back."""
    return log.groupBy("topic", "partition", "key", "value").agg(
        F.min("offset").alias("offset"), F.min_by("timestamp", "offset").alias("timestamp"))


def topic_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The message log with re-delivered copies removed, decoded, for
    consumers that must see each message once."""
    kept = first_deliveries(read_table(spark, tables_dir, "topic_log"))
    return kept.select("topic", "partition", "offset", F.col("key").cast("string").alias("key_text"),
                       F.col("value").cast("string").alias("value_text"), "timestamp")


def partition_hour_counts(log: DataFrame) -> DataFrame:
    """Messages and bytes (key and value) per topic, partition and hour of
    broker time; a partial aggregate that also runs on a stream."""
    hour = batch_floor(F.col("timestamp"), 3600).alias("hour_start")
    size = F.coalesce(F.octet_length("key"), F.lit(0)) + F.coalesce(F.octet_length("value"), F.lit(0))
    return log.groupBy("topic", "partition", hour).agg(
        F.count(F.lit(1)).alias("messages"), F.sum(size.cast("long")).alias("bytes"))


def with_share(counts: DataFrame) -> DataFrame:
    """Add each partition's share of its topic's messages that hour: a window
    over the few partitions of each topic and hour."""
    topic_hour = Window.partitionBy("topic", "hour_start")
    return counts.withColumn("share", F.col("messages") / F.sum("messages").over(topic_hour))


def partition_hotspots(log: DataFrame) -> DataFrame:
    """Per topic, partition and hour of broker time: messages, bytes and the
    partition's share of its topic's messages that hour."""
    return with_share(partition_hour_counts(log))


def topic_partition_hotspots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which partitions the hot key overloads, hour by hour."""
    return partition_hotspots(read_table(spark, tables_dir, "topic_log"))


def topic_redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redelivery_counts(read_table(spark, tables_dir, "topic_log"))


# Expected results as DuckDB SQL over topic_log.
ENVELOPE_UNWRAP_SQL = f"""
SELECT topic, partition, "offset", decode(key) AS key_text, {_PAYLOAD} AS payload, {_STATUS} AS status
FROM topic_log
"""

_VF = fields("payload", ",")
_AF = fields("payload", " ")
# Messages with the outcome of parsing them.
ENVELOPE_STATUS_ROWS = f"""
WITH m AS (SELECT topic, timestamp, {_STATUS} AS env, {_PAYLOAD} AS payload FROM topic_log),
p AS (SELECT topic, timestamp, env, {_VF} AS vf, {_AF} AS af FROM m),
s AS (SELECT topic, timestamp, CASE
   WHEN env <> 'ok' THEN env
   WHEN topic = 'visits' THEN CASE WHEN len(vf) <> 7 THEN 'arity'
        WHEN {minute_time("vf[3]", "/")} IS NULL THEN 'invalid' ELSE 'ok' END
   WHEN topic = 'actions' THEN CASE WHEN len(vf) <> 3 THEN 'arity'
        WHEN {minute_time("vf[3]", "-")} IS NULL THEN 'invalid' ELSE 'ok' END
   WHEN topic = 'access' THEN CASE WHEN len(af) < 6 THEN 'arity'
        WHEN {int32("split_part(af[6], 'm', 1)")} IS NULL THEN 'invalid' ELSE 'ok' END
   ELSE 'ok' END AS status FROM p)
"""

ENVELOPE_REJECT_REPORT_SQL = ENVELOPE_STATUS_ROWS + """
SELECT topic, status, count(*) AS count FROM s GROUP BY topic, status
"""

TOPIC_ARCHIVE_SQL = """
SELECT topic, partition, "offset", decode(key) AS key_text, decode(value) AS value_text, timestamp,
       CAST(timezone('UTC', timestamp) AS DATE) AS day
FROM topic_log
"""

TOPIC_REDELIVERY_REPORT_SQL = """
WITH g AS (SELECT topic, partition, key, value, count(*) AS n FROM topic_log GROUP BY ALL)
SELECT topic, partition, CAST(sum(n) AS BIGINT) AS messages, count(*) AS distinct_messages,
       CAST(sum(n) - count(*) AS BIGINT) AS redelivered
FROM g GROUP BY ALL
"""

TOPIC_DEDUP_SQL = """
WITH f AS (SELECT topic, partition, min("offset") AS "offset" FROM topic_log GROUP BY topic, partition, key, value)
SELECT t.topic, t.partition, t."offset", decode(t.key) AS key_text, decode(t.value) AS value_text, t.timestamp
FROM topic_log t JOIN f USING (topic, partition, "offset")
"""

TOPIC_PARTITION_HOTSPOTS_SQL = """
WITH c AS (SELECT topic, partition,
                  to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 3600000000) // 1000000) AS hour_start,
                  count(*) AS messages,
                  CAST(sum(coalesce(octet_length(key), 0) + coalesce(octet_length(value), 0)) AS BIGINT) AS bytes
           FROM topic_log GROUP BY ALL)
SELECT *, messages / sum(messages) OVER (PARTITION BY topic, hour_start) AS share FROM c
"""
