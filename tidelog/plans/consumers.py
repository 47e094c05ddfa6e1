"""Consumer groups and their stored offsets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.operators import offsets
from tidelog.tables import read_table

RESUME_GROUP, RESUME_TOPIC = "city-activity", "actions"
LEDGER_BATCH_SECONDS = 10


def _ledger(spark, tables_dir):
    return read_table(spark, tables_dir, "offset_ledger")


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "topic_log").select(
        "key", "value", "topic", "partition", "offset", "timestamp")


def resume_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.resume_positions(_ledger(spark, tables_dir), _log(spark, tables_dir))


def resume_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.replay_positions(_ledger(spark, tables_dir))


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.consumer_lag(_ledger(spark, tables_dir), _log(spark, tables_dir))


def consumer_lag_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag of every group partition right after each stored batch: how far
    behind the log each consumer was over time, not only now."""
    return offsets.lag_history(_ledger(spark, tables_dir), _log(spark, tables_dir))


def offset_ledger_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.ledger_audit(_ledger(spark, tables_dir), _log(spark, tables_dir))


def offset_ledger_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.ledger_from_batches(_log(spark, tables_dir), RESUME_GROUP, RESUME_TOPIC,
                                       LEDGER_BATCH_SECONDS)


def merged_ranges(ledger: DataFrame) -> DataFrame:
    """The ledger's offset ranges, merged where they overlap or touch.

    An entry without an end is empty and lies at its start; entries that end
    before they start are left out. Entries with one start are combined before
    the ranges of a topic partition are put in order."""
    place = ["group_id", "topic", "partition"]
    starts = ledger.withColumn("until_offset", F.coalesce("until_offset", "from_offset")).where(
        "until_offset >= from_offset").groupBy(*place, "from_offset").agg(
        *[F.max(c).alias(c) for c in ("until_offset", "batch_id", "committed_at")])
    in_order = Window.partitionBy(*place).orderBy("from_offset")
    reached = F.max("until_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    numbered = starts.withColumn("_opens", F.when(F.col("from_offset") <= reached, 0).otherwise(1)).withColumn(
        "_range", F.sum("_opens").over(in_order))
    return numbered.groupBy(*place, "_range").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset"),
        F.max("batch_id").alias("last_batch_id"), F.max("committed_at").alias("committed_at")).drop("_range")


def offset_ledger_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The contiguous offset ranges that each consumer group has read, as a
    smaller ledger to write beside the old one."""
    return merged_ranges(_ledger(spark, tables_dir))


def unread_messages(log: DataFrame, ledger: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Messages of ``topic`` at or above the group's resume point, decoded:
    in a partition with stored entries from the highest stored position, in
    one without from its first message.

    The stored positions come from the ledger alone (one row per partition),
    so the log is read once."""
    group_ledger = ledger.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    stored = offsets.stored_position(group_ledger).groupBy("partition").agg(
        F.max("position").alias("next_offset"))
    topic_msgs = log.where(F.col("topic") == topic)
    unread = (topic_msgs.join(F.broadcast(stored), "partition", "left")
              .where(F.col("next_offset").isNull() | (F.col("offset") >= F.col("next_offset"))))
    return unread.select("topic", "partition", "offset",
                         F.col("key").cast("string").alias("key_text"),
                         F.col("value").cast("string").alias("value_text"))


def resumable_consumer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages the 'city-activity' group delivers on restart from 'actions'."""
    return unread_messages(_log(spark, tables_dir), _ledger(spark, tables_dir),
                           RESUME_GROUP, RESUME_TOPIC)


_POSITIONS = """
WITH st AS (SELECT group_id, topic, partition, max(coalesce(until_offset, from_offset)) AS stored
            FROM offset_ledger GROUP BY ALL),
gt AS (SELECT DISTINCT group_id, topic FROM offset_ledger),
lp AS (SELECT topic, partition, min("offset") AS low, max("offset") + 1 AS end_offset, count(*) AS messages
       FROM topic_log GROUP BY ALL),
allp AS (SELECT group_id, topic, partition FROM st
         UNION SELECT gt.group_id, gt.topic, lp.partition FROM gt JOIN lp USING (topic)),
pos AS (SELECT a.group_id, a.topic, a.partition, coalesce(st.stored, lp.low) AS next_offset
        FROM allp a LEFT JOIN st USING (group_id, topic, partition) LEFT JOIN lp USING (topic, partition))
"""

# Expected results as DuckDB SQL over offset_ledger and topic_log.
RESUME_POSITIONS_SQL = _POSITIONS + "SELECT group_id, topic, partition, next_offset FROM pos"

RESUME_REPLAY_SQL = """
SELECT group_id, topic, partition,
       arg_max(from_offset, (batch_id, committed_at, from_offset)) AS replay_offset
FROM offset_ledger GROUP BY ALL
"""

CONSUMER_LAG_SQL = _POSITIONS + """
SELECT p.group_id, p.topic, p.partition, p.next_offset, lp.end_offset,
       (SELECT count(*) FROM topic_log t WHERE t.topic = p.topic AND t.partition = p.partition
          AND t."offset" >= p.next_offset) AS lag
FROM pos p LEFT JOIN lp USING (topic, partition)
"""

OFFSET_LEDGER_CHECK_SQL = _POSITIONS + """
, e AS (SELECT group_id, topic, partition, count(*) AS entries,
               count(*) FILTER (WHERE until_offset IS NULL) AS open_entries FROM offset_ledger GROUP BY ALL),
d AS (SELECT group_id, topic, partition, count(*) AS n FROM (SELECT DISTINCT * FROM offset_ledger) GROUP BY ALL),
u AS (SELECT p.group_id, p.topic, p.partition, count(t."offset") AS uncovered
      FROM pos p JOIN topic_log t ON t.topic = p.topic AND t.partition = p.partition AND t."offset" < p.next_offset
      WHERE NOT EXISTS (SELECT 1 FROM offset_ledger l WHERE l.group_id = p.group_id AND l.topic = p.topic
            AND l.partition = p.partition AND t."offset" >= l.from_offset
            AND t."offset" < coalesce(l.until_offset, l.from_offset + 1))
      GROUP BY ALL)
SELECT e.group_id, e.topic, e.partition, e.entries, e.entries - d.n AS repeated, e.open_entries,
       coalesce(u.uncovered, 0) AS uncovered
FROM e JOIN d USING (group_id, topic, partition) LEFT JOIN u USING (group_id, topic, partition)
"""

OFFSET_LEDGER_BUILD_SQL = """
WITH m AS (SELECT partition, "offset", to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 10000000) // 1000000) AS b
           FROM topic_log WHERE topic = 'actions'),
ids AS (SELECT b, row_number() OVER (ORDER BY b) - 1 AS batch_id FROM (SELECT DISTINCT b FROM m))
SELECT 'city-activity' AS group_id, 'actions' AS topic, partition, batch_id, min("offset") AS from_offset,
       max("offset") + 1 AS until_offset
FROM m JOIN ids USING (b) GROUP BY ALL
"""

RESUMABLE_CONSUMER_SQL = """
WITH l AS (SELECT * FROM offset_ledger WHERE group_id = 'city-activity' AND topic = 'actions'),
st AS (SELECT partition, max(coalesce(until_offset, from_offset)) AS stored FROM l GROUP BY ALL),
lp AS (SELECT partition, min("offset") AS low FROM topic_log WHERE topic = 'actions' GROUP BY ALL),
pos AS (SELECT partition, coalesce(stored, low) AS next_offset FROM lp FULL JOIN st USING (partition))
SELECT t.topic, t.partition, t."offset", decode(t.key) AS key_text, decode(t.value) AS value_text
FROM topic_log t JOIN pos USING (partition) WHERE t.topic = 'actions' AND t."offset" >= pos.next_offset
  AND EXISTS (SELECT 1 FROM l)
"""

CONSUMER_LAG_HISTORY_SQL = """
WITH b AS (SELECT group_id, topic, partition, batch_id, max(committed_at) AS committed_at,
                  max(coalesce(until_offset, from_offset)) AS pos FROM offset_ledger GROUP BY ALL),
r AS (SELECT *, max(pos) OVER (PARTITION BY group_id, topic, partition ORDER BY batch_id) AS next_offset FROM b),
e AS (SELECT r.*, (SELECT max(t."offset") + 1 FROM topic_log t WHERE t.topic = r.topic AND t.partition = r.partition
                   AND t.timestamp <= r.committed_at) AS end_offset FROM r)
SELECT group_id, topic, partition, batch_id, committed_at, next_offset, end_offset,
       (SELECT count(*) FROM topic_log t WHERE t.topic = e.topic AND t.partition = e.partition
          AND t."offset" >= e.next_offset AND t."offset" < e.end_offset) AS lag
FROM e
"""

OFFSET_LEDGER_COMPACT_SQL = """
WITH l AS (SELECT group_id, topic, partition, from_offset AS a, coalesce(until_offset, from_offset) AS b, batch_id, committed_at
           FROM offset_ledger WHERE coalesce(until_offset, from_offset) >= from_offset),
o AS (SELECT *, coalesce(a > max(b) OVER (PARTITION BY group_id, topic, partition ORDER BY a, b
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS opens FROM l),
n AS (SELECT *, sum(opens::INT) OVER (PARTITION BY group_id, topic, partition ORDER BY a, b
                                      ROWS UNBOUNDED PRECEDING) AS n FROM o)
SELECT group_id, topic, partition, min(a) AS from_offset, max(b) AS until_offset, max(batch_id) AS last_batch_id,
       max(committed_at) AS committed_at
FROM n GROUP BY group_id, topic, partition, n
"""
