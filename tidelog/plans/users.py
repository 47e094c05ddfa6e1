"""What each user did, over the visit and action topics and the keyed store.

Event times have minute precision. Messages are first counted per user and minute, so
what later steps hold for one user is bounded by the minutes of the log's time span,
however many messages a hot user sends. Repeated deliveries count each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.functions.times import utc_date
from tidelog.plans.city import parsed_actions
from tidelog.plans.keyed_store import CITY_FAMILY, CITY_QUALIFIER
from tidelog.plans.messages import ACTIONS, VISITS, topic_log
from tidelog.plans.visits import parsed_visits
from tidelog.session import checkpoint_table
from tidelog.sqltext import envelope_payload, envelope_status, fields, minute_time, utc
from tidelog.tables import read_table

SESSION_GAP_MINUTES = 30
PROFILE_FIELDS = ("name", "city", "tier")


def user_minutes(visits: DataFrame, actions: DataFrame) -> DataFrame:
    """Good messages per user and minute, a row for each topic: (user_id, event_time,
    visits, actions, visit), where `visit` holds the time and item of the minute's last
    visit by offset, then partition.

    Rejects fall into a group without a good message, dropped after the aggregate."""
    good = F.count(F.when(F.col("status") == "ok", 1))
    visit = F.struct("visit_time", "item")
    visited = visits.groupBy(F.col("account").alias("user_id"), F.col("visit_time").alias("event_time")).agg(
        good.alias("visits"), F.lit(0).cast("long").alias("actions"),
        F.max_by(visit, F.struct("offset", "partition")).alias("visit"))
    acted = actions.groupBy("user_id", F.col("action_time").alias("event_time")).agg(
        F.lit(0).cast("long").alias("visits"), good.alias("actions"))
    return visited.unionByName(acted, allowMissingColumns=True).where("visits + actions > 0")


def sessions(minutes: DataFrame, gap_minutes: int = SESSION_GAP_MINUTES) -> DataFrame:
    """Runs of a user's events with no longer pause than the gap."""
    by_time = Window.partitionBy("user_id").orderBy("event_time")
    pause = F.unix_seconds("event_time") - F.unix_seconds(F.lag("event_time").over(by_time))
    opened = minutes.withColumn("_opens", F.when(pause <= gap_minutes * 60, 0).otherwise(1))
    numbered = opened.withColumn("_session", F.sum("_opens").over(by_time))
    return numbered.groupBy("user_id", "_session").agg(
        F.min("event_time").alias("session_start"), F.max("event_time").alias("session_end"),
        F.sum("visits").alias("visits"), F.sum("actions").alias("actions")).drop("_session")


def _topics(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (parsed_visits(topic_log(spark, tables_dir, VISITS)),
            parsed_actions(topic_log(spark, tables_dir, ACTIONS)))


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's visits and actions in sessions half an hour apart."""
    return sessions(user_minutes(*_topics(spark, tables_dir)))


def action_last_visit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each action with the user's last visit up to its time, to see what led to it.

    The visit is found once per user and minute, then joined to the actions, which are
    parsed once and written for both steps."""
    visits, actions = _topics(spark, tables_dir)
    actions = checkpoint_table(actions.select("partition", "offset", "user_id", "action", "action_time", "status"),
                               spark, "actions")
    # the default frame reaches to the end of the row's own minute
    so_far = Window.partitionBy("user_id").orderBy("event_time")
    last = user_minutes(visits, actions).withColumn("visit", F.last("visit", ignorenulls=True).over(so_far)).where(
        "actions > 0").select(F.col("user_id").alias("_user"), "event_time", "visit")
    # null-safe, or a test for nulls would repeat the parsing of the visits
    same = F.col("user_id").eqNullSafe(F.col("_user")) & F.col("action_time").eqNullSafe(F.col("event_time"))
    return actions.join(last, same).select(
        "partition", "offset", "user_id", "action", "action_time", "visit.visit_time", "visit.item")


def user_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per user: stored details, message counts, first and last event."""
    seen = user_minutes(*_topics(spark, tables_dir)).groupBy("user_id").agg(
        F.sum("visits").alias("visits"), F.sum("actions").alias("actions"),
        F.min("event_time").alias("first_seen"), F.max("event_time").alias("last_seen"))
    cells = read_table(spark, tables_dir, "cells").where(F.col("family") == CITY_FAMILY)
    details = cells.groupBy(F.col("row_key").alias("user_id")).agg(*[
        F.max_by("value", F.when(F.col("qualifier") == name, F.col("version"))).alias(name) for name in PROFILE_FIELDS])
    return details.join(seen, "user_id", "full").select(
        "user_id", *PROFILE_FIELDS, *[F.coalesce(x, F.lit(0)).alias(x) for x in ("visits", "actions")],
        "first_seen", "last_seen")


def visitor_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of the visitors first seen on a day who come back on each later day."""
    visits = parsed_visits(topic_log(spark, tables_dir, VISITS))
    days = visits.groupBy("visitor", utc_date(F.col("visit_time")).alias("day")).agg(
        F.count(F.when(F.col("status") == "ok", 1)).alias("_n")).where("_n > 0")
    cohorts = days.withColumn("cohort_day", F.min("day").over(Window.partitionBy("visitor")))
    counts = cohorts.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("day_number")).agg(
        F.count(F.lit(1)).alias("visitors"))
    # the whole cohort is there on day 0
    return counts.withColumn("share", F.col("visitors") / F.max("visitors").over(Window.partitionBy("cohort_day")))


def user_city_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which each user had each city, from stored versions and changes.

    A change replaces the stored cell of the same version; a delete leaves no city."""
    def of_city(table: str, op) -> DataFrame:
        return read_table(spark, tables_dir, table).where(
            (F.col("family") == CITY_FAMILY) & (F.col("qualifier") == CITY_QUALIFIER)).select(
            F.col("row_key").alias("user_id"), "version", F.struct(
                F.lit(table == "cell_changes").alias("change"), (op == "put").alias("held"), F.col("value").alias("city")
            ).alias("write"))

    writes = of_city("cells", F.lit("put")).union(of_city("cell_changes", F.col("op"))).groupBy(
        "user_id", "version").agg(F.max("write").alias("write"))
    state = writes.select("user_id", "version", F.struct(
        "write.held", F.when(F.col("write.held"), F.col("write.city")).alias("city")).alias("state"))
    by_version = Window.partitionBy("user_id").orderBy("version")
    turns = state.withColumn("_before", F.lag("state").over(by_version)).where(~F.col("state").eqNullSafe(F.col("_before")))
    return turns.withColumn("valid_to", F.lead("version").over(by_version)).where("state.held").select(
        "user_id", "state.city", F.col("version").alias("valid_from"), "valid_to")


_EVENTS = f"""
WITH m AS (SELECT topic, partition, "offset", {envelope_payload("value")} AS payload FROM topic_log
           WHERE {envelope_status("value")} = 'ok'),
p AS (SELECT *, {fields("payload", ",")} AS f FROM m),
v AS (SELECT partition, "offset", f[1] AS visitor, f[2] AS user_id, f[7] AS item, {minute_time("f[3]", "/")} AS ts
      FROM p WHERE topic = 'visits' AND len(f) = 7 AND ts IS NOT NULL),
a AS (SELECT partition, "offset", f[1] AS user_id, f[2] AS action, {minute_time("f[3]", "-")} AS ts
      FROM p WHERE topic = 'actions' AND len(f) = 3 AND ts IS NOT NULL),
e AS (SELECT user_id, ts, 1 AS v, 0 AS a FROM v UNION ALL SELECT user_id, ts, 0, 1 FROM a)
"""

# Expected results as DuckDB SQL over topic_log, cells and cell_changes.
USER_SESSIONS_SQL = _EVENTS + f"""
, o AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS opens
        FROM e),
s AS (SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY ts) AS n FROM o)
SELECT user_id, {utc("min(ts)")} AS session_start, {utc("max(ts)")} AS session_end,
       CAST(sum(v) AS BIGINT) AS visits, CAST(sum(a) AS BIGINT) AS actions FROM s GROUP BY user_id, n
"""

ACTION_LAST_VISIT_SQL = _EVENTS + f"""
, r AS (SELECT *, row_number() OVER (PARTITION BY user_id, ts ORDER BY "offset" DESC, partition DESC) AS n FROM v)
SELECT a.partition, a."offset", a.user_id, a.action, {utc("a.ts")} AS action_time, {utc("r.ts")} AS visit_time, r.item
FROM a ASOF LEFT JOIN (SELECT * FROM r WHERE n = 1) r ON a.user_id = r.user_id AND a.ts >= r.ts
"""

USER_PROFILE_SQL = _EVENTS + f"""
, s AS (SELECT user_id, sum(v) AS visits, sum(a) AS actions, min(ts) AS low, max(ts) AS high FROM e GROUP BY user_id),
c AS (SELECT row_key AS user_id, arg_max_null(value, version) FILTER (WHERE qualifier = 'name') AS name,
             arg_max_null(value, version) FILTER (WHERE qualifier = 'city') AS city,
             arg_max_null(value, version) FILTER (WHERE qualifier = 'tier') AS tier
      FROM cells WHERE family = 'info' GROUP BY row_key)
SELECT user_id, name, city, tier, CAST(coalesce(visits, 0) AS BIGINT) AS visits,
       CAST(coalesce(actions, 0) AS BIGINT) AS actions, {utc("low")} AS first_seen, {utc("high")} AS last_seen
FROM c FULL JOIN s USING (user_id)
"""

VISITOR_RETENTION_SQL = _EVENTS + """
, f AS (SELECT visitor, CAST(min(ts) AS DATE) AS cohort_day FROM v GROUP BY visitor),
n AS (SELECT cohort_day, count(*) AS size FROM f GROUP BY cohort_day)
SELECT cohort_day, CAST(CAST(ts AS DATE) - cohort_day AS INTEGER) AS day_number, count(DISTINCT visitor) AS visitors,
       count(DISTINCT visitor) / any_value(size) AS share
FROM v JOIN f USING (visitor) JOIN n USING (cohort_day) GROUP BY ALL
"""

USER_CITY_HISTORY_SQL = """
WITH c AS (SELECT DISTINCT row_key, version, value, op = 'put' AS held FROM cell_changes
           WHERE family = 'info' AND qualifier = 'city'),
w AS (SELECT * FROM c UNION ALL
      SELECT DISTINCT row_key, version, value, true FROM cells s WHERE family = 'info' AND qualifier = 'city'
      AND NOT EXISTS (SELECT 1 FROM c WHERE c.row_key = s.row_key AND c.version = s.version)),
b AS (SELECT *, lag(held) OVER u AS held_before, lag(value) OVER u AS value_before, lead(version) OVER u AS next
      FROM w WINDOW u AS (PARTITION BY row_key ORDER BY version)),
t AS (SELECT *, sum(CASE WHEN held AND held_before AND value IS NOT DISTINCT FROM value_before THEN 0 ELSE 1 END)
                OVER (PARTITION BY row_key ORDER BY version) AS n FROM b)
SELECT row_key AS user_id, any_value(value) AS city, min(version) AS valid_from, arg_max_null(next, version) AS valid_to
FROM t WHERE held GROUP BY row_key, n
"""
