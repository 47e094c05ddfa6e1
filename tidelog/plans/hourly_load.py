"""The message log loaded hour by hour into typed tables.

Good messages go to the table of their topic, all others with their raw value to the
rejects. An hour comes into force in all tables with one commit, so readers see all of
it or nothing, also after a failure between two tables; an hour that is in force is
not loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.functions.text import field
from tidelog.plans.messages import ACCESS, ACTIONS, ENVELOPE_STATUS_ROWS, VISITS, topic_log, unwrapped, with_message_status
from tidelog.session import new_run_dir
from tidelog.sources.commits import Entry, current, new_folder, publish, read_parts

REJECTS = "rejects"
# Hours are numbered from the epoch.
HOUR_SECONDS = 3600
MESSAGE = "topic string, partition int, offset long, timestamp timestamp"
# Columns of each table after those of the message: place in the payload, or None for a
# column that is parsed.
COLUMNS = {
    VISITS: {"visitor": 0, "account": 1, "event_time": None, "province": 3, "city": 4, "ip": 5, "item": 6},
    ACTIONS: {"user_id": 0, "action": 1, "event_time": None},
    ACCESS: {"client": 3, "url": 4, "latency_ms": None},
    REJECTS: {"status": None, "value": None},
}
TYPES = {"event_time": "timestamp", "latency_ms": "int", "value": "binary"}


def loaded_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of all loaded hours: 'visits', 'actions', 'access' or 'rejects'."""
    parts = [e for e in current(spark, root).values() if e.name == name]
    columns = ", ".join(f"{c} {TYPES.get(c, 'string')}" for c in COLUMNS[name])
    return read_parts(spark, root, parts, f"{MESSAGE}, {columns}")


def _typed(log: DataFrame) -> DataFrame:
    """Messages with their target and the columns of all tables; those of other tables
    are null, which takes no room in the files."""
    msgs = with_message_status(unwrapped(log), keep_parsed=True)
    good = (F.col("status") == "ok") & F.col("topic").isin(VISITS, ACTIONS, ACCESS)
    target = F.when(good, F.col("topic")).otherwise(F.lit(REJECTS))
    places: dict[str, list] = {}
    for name, columns in COLUMNS.items():
        for column, place in columns.items():
            value = F.col(column) if place is None else field(F.col("fields"), place)
            places.setdefault(column, []).append((name, value))
    made = [F.coalesce(*[F.when(F.col("target") == name, value) for name, value in options]).alias(c)
            for c, options in places.items()]
    return msgs.withColumn("target", target).select("topic", "partition", "offset", "timestamp", "target", *made)


def load_hours(spark: SparkSession, root: str, log: DataFrame) -> DataFrame:
    """Load all hours of the log that the tables in `root` don't have yet, and return how
    many messages came to each table: (load_start, target, messages)."""
    hour = F.floor(F.unix_seconds("timestamp") / HOUR_SECONDS).cast("string")
    done = spark.createDataFrame([(p,) for p in {p for _, p in current(spark, root)}], "hour string")
    fresh = log.withColumn("hour", hour).join(F.broadcast(done), "hour", "left_anti").drop("hour")  # a row per hour
    folder = new_folder("hours")
    # a busy hour is written by several tasks, one for each partition of its topic
    (_typed(fresh).withColumn("hour", hour).repartition("target", "hour", "topic", "partition")
     .write.partitionBy("target", "hour").parquet(f"{root}/{folder}"))
    written = spark.read.schema("target string, hour string, offset long").parquet(f"{root}/{folder}")
    counts = written.groupBy("target", "hour").count().collect()  # a row per table and hour
    if counts:
        publish(spark, root, [Entry(r["target"], r["hour"], f"{folder}/target={r['target']}/hour={r['hour']}", str(r["count"]))
                              for r in counts])
    rows = spark.createDataFrame([tuple(r) for r in counts], "target string, hour string, messages long")
    return rows.select(F.timestamp_seconds(F.col("hour").cast("long") * HOUR_SECONDS).alias("load_start"), "target", "messages")


def topic_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the whole message log into new tables."""
    return load_hours(spark, new_run_dir(spark, "topic-tables"), topic_log(spark, tables_dir))


TOPIC_TABLE_LOAD_SQL = ENVELOPE_STATUS_ROWS + """
SELECT to_timestamp((epoch_us(timestamp) - epoch_us(timestamp) % 3600000000) // 1000000) AS load_start,
       CASE WHEN status = 'ok' AND topic IN ('visits', 'actions', 'access') THEN topic ELSE 'rejects' END AS target,
       count(*) AS messages
FROM s GROUP BY ALL
"""
