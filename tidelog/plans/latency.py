"""Latency and hits per URL from the enveloped access-log topic.

Good messages unwrap to an access line with 6+ space fields and an integer
latency (field 5 up to its first 'm'); the URL is field 4 as written. Rejects
are kept out of the aggregates and counted per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.text import field
from tidelog.functions.times import batch_floor, with_minute_time
from tidelog.operators.quantiles import nearest_rank_percentiles
from tidelog.operators.records import access_fields
from tidelog.plans.messages import ACCESS, topic_log, unwrapped
from tidelog.sqltext import batch_start, bucket_start, envelope_payload, envelope_status, fields, int32, minute_time

BATCH_SECONDS = 5


def parsed_access(log: DataFrame) -> DataFrame:
    """Access messages with url_text, latency and ``good``."""
    msgs = access_fields(unwrapped(log), value="payload")
    good = ((F.col("envelope_status") == "ok") & (F.col("n_fields") >= 6)
            & F.col("latency").isNotNull())
    return msgs.withColumn("good", F.coalesce(good, F.lit(False)))


def latency_by(msgs: DataFrame, by: list) -> DataFrame:
    """Sum div count of good latencies per (by..., url). Rejects are counted
    out inside the aggregate and empty groups dropped after it, so the
    envelope parsing is never copied into a pushed-down filter."""
    good = F.col("good")
    sums = msgs.groupBy(*by, F.col("url_text").alias("url")).agg(
        F.sum(F.when(good, F.col("latency").cast("long"))).alias("_sum"),
        F.count(F.when(good, 1)).alias("messages"))
    return (sums.where(F.col("messages") > 0)
            .withColumn("mean_latency", F.expr("_sum div messages")).drop("_sum"))


def rejects_per_batch(msgs: DataFrame, batch_seconds: int = BATCH_SECONDS) -> DataFrame:
    return msgs.groupBy(batch_floor(F.col("timestamp"), batch_seconds).alias("batch_start")).agg(
        F.count(F.when(~F.col("good"), 1)).alias("rejected"))


def _access(spark, tables_dir):
    return parsed_access(topic_log(spark, tables_dir, ACCESS))


def topic_url_latency(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch = batch_floor(F.col("timestamp"), BATCH_SECONDS).alias("batch_start")
    return latency_by(_access(spark, tables_dir), [batch]).select("batch_start", "url", "mean_latency")


def topic_url_latency_cumulative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latency_by(_access(spark, tables_dir), []).select("url", "mean_latency", "messages")


def topic_url_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    batch = batch_floor(F.col("timestamp"), BATCH_SECONDS).alias("batch_start")
    hits = _access(spark, tables_dir).groupBy(batch, F.col("url_text").alias("url")).agg(
        F.count(F.when(F.col("good"), 1)).alias("hits"))
    return hits.where(F.col("hits") > 0)


def topic_url_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """p50, p95 and p99 latency per five-minute event-time bucket and URL,
    for latency alerts that a truncated mean hides. The event time is the
    line's own 'yyyy-MM-dd HH:mm' (fields 0 and 1); good messages with a
    valid time count. Percentiles are exact nearest-rank values."""
    msgs = access_fields(unwrapped(topic_log(spark, tables_dir, ACCESS)), value="payload")
    msgs = msgs.withColumn("_fields", F.split(F.col("payload"), " ", 3))
    msgs = with_minute_time(msgs, F.concat_ws(" ", field(F.col("_fields"), 0), field(F.col("_fields"), 1)),
                            "-", "event_time", bucket_start="bucket_start")
    good = ((F.col("envelope_status") == "ok") & (F.col("n_fields") >= 6)
            & F.col("event_time").isNotNull())
    timed = msgs.select("bucket_start", F.col("url_text").alias("url"),
                        F.when(good, F.col("latency")).alias("latency"))
    return nearest_rank_percentiles(timed, ["bucket_start", "url"], "latency").select(
        "bucket_start", "url", "messages", "p50", "p95", "p99")


_ACCESS_MSGS = f"""
WITH m AS (SELECT timestamp, {envelope_status("value")} AS env, {envelope_payload("value")} AS payload
           FROM topic_log WHERE topic = 'access'),
p AS (SELECT timestamp, env, {fields("payload", " ")} AS f FROM m),
g AS (SELECT timestamp, f[5] AS url, {int32("split_part(f[6], 'm', 1)")} AS lat FROM p
      WHERE env = 'ok' AND len(f) >= 6),
ok AS (SELECT * FROM g WHERE lat IS NOT NULL)
"""

# Expected results as DuckDB SQL over topic_log.
TOPIC_URL_LATENCY_SQL = _ACCESS_MSGS + f"""
SELECT {batch_start("timestamp", 5)} AS batch_start, url, CAST(sum(lat) AS BIGINT) // count(*) AS mean_latency
FROM ok GROUP BY ALL
"""

TOPIC_URL_LATENCY_CUMULATIVE_SQL = _ACCESS_MSGS + """
SELECT url, CAST(sum(lat) AS BIGINT) // count(*) AS mean_latency, count(*) AS messages FROM ok GROUP BY url
"""

TOPIC_URL_HITS_SQL = _ACCESS_MSGS + f"""
SELECT {batch_start("timestamp", 5)} AS batch_start, url, count(*) AS hits FROM ok GROUP BY ALL
"""

TOPIC_URL_LATENCY_PERCENTILES_SQL = f"""
WITH m AS (SELECT {envelope_status("value")} AS env, {envelope_payload("value")} AS payload
           FROM topic_log WHERE topic = 'access'),
p AS (SELECT env, {fields("payload", " ")} AS f FROM m),
g AS (SELECT f[5] AS url, {int32("split_part(f[6], 'm', 1)")} AS lat,
             {minute_time("f[1] || ' ' || f[2]", "-")} AS ts
      FROM p WHERE env = 'ok' AND len(f) >= 6),
ok AS (SELECT {bucket_start("ts")} AS bucket_start, url, lat FROM g WHERE lat IS NOT NULL AND ts IS NOT NULL),
v AS (SELECT bucket_start, url, lat, count(*) AS n FROM ok GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY bucket_start, url ORDER BY lat) AS run,
             sum(n) OVER (PARTITION BY bucket_start, url) AS total FROM v)
SELECT bucket_start, url, CAST(max(total) AS BIGINT) AS messages,
       min(lat) FILTER (WHERE run >= (50 * total + 99) // 100) AS p50,
       min(lat) FILTER (WHERE run >= (95 * total + 99) // 100) AS p95,
       min(lat) FILTER (WHERE run >= (99 * total + 99) // 100) AS p99
FROM r GROUP BY ALL
"""
