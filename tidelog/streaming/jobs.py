"""The streaming jobs: line streams, topic streams and keyed-table updates.

Each job takes a streaming DataFrame (from ``tidelog.sources``: a directory
or socket line stream, a broker topic, or a folder of captured messages),
the output and checkpoint folders, and returns the started query. The
transformations are the same DataFrame functions the batch jobs use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.functions.times import batch_floor, floor_minutes
from tidelog.operators import keyed
from tidelog.plans import city, latency, lines, visits
from tidelog.session import checkpoint_table
from tidelog.sources.sinks import topic_messages
from tidelog.streaming.batches import (
    read_per_batch,
    read_running,
    start_per_batch,
    start_running_aggregate,
    write_batch,
)
from tidelog.streaming.ledger import batch_id_offset, ledger_rows, read_ledger, record_offsets, unread

# ---- line streams ---------------------------------------------------------


def _file(batch: DataFrame) -> tuple[str, ...]:
    """Lines read from files are counted per file; lines from a socket have none."""
    return ("path",) if "path" in batch.columns else ()


def word_count_per_batch(line_stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                         delimiter: str = " ", token: str = "word", **opts) -> StreamingQuery:
    """Counts per micro-batch and file; nothing carries over between batches."""
    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return lines.word_counts(batch, delimiter, token, by=_file(batch))
    return start_per_batch(line_stream, per_batch, sink_dir, checkpoint_dir, **opts)


def word_count_running(line_stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                       delimiter: str = " ", token: str = "word", **opts) -> StreamingQuery:
    """Running counts kept in checkpointed state across micro-batches."""
    counts = lines.word_counts(line_stream, delimiter, token)
    return start_running_aggregate(counts, sink_dir, checkpoint_dir, keys=[token], **opts)


def visit_count_per_batch(line_stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                          **opts) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return lines.visit_counts(batch, by=_file(batch))
    return start_per_batch(line_stream, per_batch, sink_dir, checkpoint_dir, **opts)


def visit_count_running(line_stream: DataFrame, sink_dir: str, checkpoint_dir: str,
                        **opts) -> StreamingQuery:
    return start_running_aggregate(lines.visit_counts(line_stream), sink_dir, checkpoint_dir, keys=["bucket"], **opts)


# ---- topic streams --------------------------------------------------------


def visit_count_topic(messages: DataFrame, sink_dir: str, checkpoint_dir: str,
                      publish_dir: str | None = None, publish_to: tuple[str, str] | None = None,
                      **opts) -> StreamingQuery:
    """Per micro-batch counts of visit messages per bucket and marker label,
    printed, stored, and published as '(bucket,count)' messages with the
    constant key 'key' -- to a broker topic (``publish_to`` = (servers,
    topic)) or, without a broker, to ``publish_dir``. The batch result is
    computed once for all outputs."""
    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return visits.batch_counts(visits.parsed_visits(batch.where(F.col("topic") == visits.VISITS)))

    def publish(result: DataFrame, batch_id: int) -> None:
        out = topic_messages(visits.publish_rows(result), "key", "value")
        if publish_to is not None:
            from tidelog.sources.sinks import publish as send
            send(out, publish_to[0], publish_to[1], acks="1")
        elif publish_dir is not None:
            write_batch(visits.publish_rows(result), publish_dir, batch_id)

    return start_per_batch(messages, per_batch, sink_dir, checkpoint_dir, side_outputs=[publish], **opts)


def visit_count_topic_running(messages: DataFrame, sink_dir: str, checkpoint_dir: str,
                              **opts) -> StreamingQuery:
    parsed = visits.parsed_visits(messages.where(F.col("topic") == visits.VISITS))
    return start_running_aggregate(visits.label_counts(parsed), sink_dir, checkpoint_dir, keys=["bucket"], **opts)


def visit_count_watermarked(messages: DataFrame, sink_dir: str, checkpoint_dir: str,
                            delay_minutes: int = visits.WATERMARK_DELAY_MINUTES,
                            **opts) -> StreamingQuery:
    """Running counts of good visit messages that drop messages later than
    the watermark. Spark treats an event time at or below its watermark as
    late; a delay of one extra millisecond makes that "earlier than latest
    event time minus the delay". State is kept per event time (minutes), so
    state at or below the watermark is evicted; buckets are summed on read
    (see :func:`read_watermarked_counts`)."""
    parsed = visits.parsed_visits(messages.where(F.col("topic") == visits.VISITS))
    counts = (parsed.withWatermark("visit_time", f"{delay_minutes} minutes 1 millisecond")
              .groupBy("visit_time").agg(F.count(F.when(F.col("status") == "ok", 1)).alias("count"))
              .where(F.col("count") > 0))
    return start_running_aggregate(counts, sink_dir, checkpoint_dir, keys=["visit_time"], **opts)


def late_report_running(messages: DataFrame, sink_dir: str, checkpoint_dir: str,
                        **opts) -> StreamingQuery:
    """Running late-arrival counts per action-topic partition and bucket:
    how many good messages came more than the delay after their event time."""
    report = city.late_arrivals(messages.where(F.col("topic") == city.ACTIONS))
    return start_running_aggregate(report, sink_dir, checkpoint_dir, keys=["partition", "bucket_start"], **opts)


def dedup_messages(messages: DataFrame, sink_dir: str, checkpoint_dir: str,
                   delay_minutes: int = 10, **opts) -> StreamingQuery:
    """Pass each message on once: a message repeating the key and value of
    an earlier one in its topic partition is dropped when it arrives within
    ``delay_minutes`` of the broker-time watermark. Streaming state holds
    the pairs seen within the delay only, not every pair ever seen."""
    deduped = (messages.withWatermark("timestamp", f"{delay_minutes} minutes")
               .dropDuplicatesWithinWatermark(["topic", "partition", "key", "value"]))

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.select("topic", "partition", "offset", F.col("key").cast("string").alias("key_text"),
                            F.col("value").cast("string").alias("value_text"), "timestamp")
    return start_per_batch(deduped, per_batch, sink_dir, checkpoint_dir, **opts)


def hotspots_running(messages: DataFrame, sink_dir: str, checkpoint_dir: str, **opts) -> StreamingQuery:
    """Running messages and bytes per topic partition and hour; the shares
    are added when the stored counts are read (:func:`read_hotspots`)."""
    from tidelog.plans import messages as message_plans

    return start_running_aggregate(message_plans.partition_hour_counts(messages), sink_dir,
                                   checkpoint_dir, keys=["topic", "partition", "hour_start"], **opts)


def read_hotspots(spark: SparkSession, sink_dir: str) -> DataFrame:
    from tidelog.plans import messages as message_plans

    counts = read_running(spark, sink_dir, ["topic", "partition", "hour_start"])
    return message_plans.with_share(counts)


def read_watermarked_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    minutes = read_running(spark, sink_dir, ["visit_time"])
    return minutes.groupBy(floor_minutes(F.col("visit_time"), 5).alias("bucket_start")).agg(
        F.sum("count").alias("count"))


def url_latency_topic(messages: DataFrame, sink_dir: str, checkpoint_dir: str,
                      rejects_dir: str, **opts) -> StreamingQuery:
    """Per micro-batch mean latency per URL; rejected messages are counted
    per batch into ``rejects_dir``."""
    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        parsed = latency.parsed_access(batch.where(F.col("topic") == latency.ACCESS))
        write_batch(latency.rejects_per_batch(parsed), rejects_dir, batch_id)
        batch_col = batch_floor(F.col("timestamp"), latency.BATCH_SECONDS).alias("batch_start")
        return latency.latency_by(parsed, [batch_col]).select("batch_start", "url", "mean_latency",
                                                              "messages")
    return start_per_batch(messages, per_batch, sink_dir, checkpoint_dir, **opts)


def url_latency_running(messages: DataFrame, sink_dir: str, checkpoint_dir: str,
                        **opts) -> StreamingQuery:
    """Running sums and counts per URL in checkpointed state."""
    parsed = latency.parsed_access(messages.where(F.col("topic") == latency.ACCESS))
    good = F.col("good")
    sums = parsed.groupBy(F.col("url_text").alias("url")).agg(
        F.sum(F.when(good, F.col("latency").cast("long"))).alias("total"),
        F.count(F.when(good, 1)).alias("messages")).where(F.col("messages") > 0)
    return start_running_aggregate(sums, sink_dir, checkpoint_dir, keys=["url"], **opts)


def read_url_latency_running(spark: SparkSession, sink_dir: str) -> DataFrame:
    rows = read_running(spark, sink_dir, ["url"])
    return rows.select("url", F.expr("total div messages").alias("mean_latency"), "messages")


# ---- city activity into a keyed table ---------------------------------------


def stored_dimension(cells: DataFrame) -> DataFrame:
    """The user-to-city dimension resolved once and written as a table, so a
    micro-batch reads one row per user instead of aggregating the store."""
    return checkpoint_table(city.city_dimension(cells), cells.sparkSession, "city-dimension")



def city_activity_store(messages: DataFrame, cells: DataFrame, store_dir: str, checkpoint_dir: str,
                        rejects_dir: str | None = None, **opts) -> StreamingQuery:
    """Counts per ten-second interval, bucket and city, stored as cells
    (row_key, info, city) = count; the interval's start is the cell version, so a
    later interval overwrites the earlier count of the same row key. The city
    dimension is resolved once, written under the work folder, and joined
    to each batch. Rejected messages are counted by interval and reason into
    ``rejects_dir``."""
    dimension = stored_dimension(cells)

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        actions = batch.where(F.col("topic") == city.ACTIONS)
        if rejects_dir is not None:
            write_batch(city.rejected_actions(actions), rejects_dir, batch_id)
        return city.batch_city_counts(actions, dimension)

    return start_per_batch(messages, per_batch, store_dir, checkpoint_dir, **opts)


def read_city_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The keyed table: per row key the count of its latest interval. An interval
    whose messages came in two micro-batches has the sum of both."""
    counts = read_per_batch(spark, store_dir).groupBy("batch_start", "row_key").agg(F.sum("count").alias("count"))
    return city.stored_counts(counts).withColumn("version", F.unix_millis("batch_start")).select(*keyed.CELL_COLUMNS)


def city_activity_running(messages: DataFrame, cells: DataFrame, sink_dir: str,
                          checkpoint_dir: str, **opts) -> StreamingQuery:
    """Cumulative counts per bucket and city in checkpointed state, each
    batch's changed counts written idempotently by batch id."""
    dimension = stored_dimension(cells)
    actions = city.parsed_actions(messages.where(F.col("topic") == city.ACTIONS))
    # a broadcast would send all users through the driver again in every micro-batch
    enriched = actions.join(dimension.hint("merge"), "user_id", "left")
    ok = F.col("status") == "ok"
    counts = (enriched.groupBy("bucket", "city").agg(F.count(F.when(ok, 1)).alias("count"))
              .where(F.col("count") > 0))
    return start_running_aggregate(counts, sink_dir, checkpoint_dir, keys=["bucket", "city"], **opts)


def read_city_running(spark: SparkSession, sink_dir: str) -> DataFrame:
    rows = read_running(spark, sink_dir, ["bucket", "city"])
    return rows.select(city.row_key().alias("row_key"), "bucket", "city", "count")


# ---- keyed store change feed ----------------------------------------------------


def apply_cell_changes(changes: DataFrame, delta_dir: str, checkpoint_dir: str,
                       **opts) -> StreamingQuery:
    """Merge each micro-batch of changes into the store: the batch's newest
    row per cell is written as a delta folder for that batch id. The store is
    the base cells plus all deltas, resolved by version (see
    :func:`read_cell_store`); order and repeats of changes do not matter."""
    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        cols = keyed.CELL_COLUMNS + ["op"]
        newest = F.max(F.struct("version", "value", "op")).alias("_n")
        return batch.groupBy(*keyed.CELL_KEY).agg(newest).select(
            *keyed.CELL_KEY, F.col("_n.value").alias("value"), F.col("_n.version").alias("version"),
            F.col("_n.op").alias("op")).select(*cols)
    return start_per_batch(changes, per_batch, delta_dir, checkpoint_dir, **opts)


def read_cell_store(spark: SparkSession, base_cells: DataFrame, delta_dir: str) -> DataFrame:
    deltas = read_per_batch(spark, delta_dir).drop("batch_id")
    return keyed.apply_changes(base_cells, deltas)


# ---- resumable consumer -----------------------------------------------------------


def resumable_consumer(spark: SparkSession, messages: DataFrame, log: DataFrame, ledger_dir: str,
                       group_id: str, topic: str, sink_dir: str, checkpoint_dir: str,
                       console_rows: int = 0, **opts) -> StreamingQuery:
    """Deliver the group's unread messages of ``topic`` (decoded), then record
    each batch's offset ranges in the ledger once the output succeeded. The
    stored positions are read before starting; batch ids continue after the
    last stored one."""
    ledger = read_ledger(spark, ledger_dir)
    offset = batch_id_offset(spark, ledger_dir, group_id, topic, checkpoint_dir)
    pending = unread(messages, ledger, log, group_id, topic)

    def per_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.select("topic", "partition", "offset",
                            F.col("key").cast("string").alias("key_text"),
                            F.col("value").cast("string").alias("value_text"))

    return start_per_batch(pending, per_batch, sink_dir, checkpoint_dir, console_rows=console_rows,
                           after_output=record_offsets(ledger_dir, group_id, topic, checkpoint_dir, offset), **opts)


__all__ = [
    "apply_cell_changes", "city_activity_running", "city_activity_store", "ledger_rows",
    "read_cell_store", "read_city_running", "read_city_store", "read_url_latency_running",
    "read_watermarked_counts",
    "resumable_consumer", "url_latency_running", "url_latency_topic", "visit_count_per_batch",
    "visit_count_running", "visit_count_topic", "visit_count_topic_running", "visit_count_watermarked",
    "word_count_per_batch", "word_count_running",
]
