"""Consumer offsets: resume points, replays, lag and ledger audits.

A ledger entry stores the offset range one micro-batch read from one topic
partition. Its stored position is ``until_offset``, or ``from_offset`` when
only the start was recorded. A group resumes each partition at the highest
stored position; a partition of one of its topics with no entries starts at
the lowest offset present in the log.

Counting messages at or above a position uses per-block prefix counts: the
log is reduced to one count per block of offsets, and only the block holding
the position is looked at offset by offset, so a hot partition is spread over
many blocks instead of one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.session import checkpoint_table

PARTITION_KEY = ["topic", "partition"]
GROUP_KEY = ["group_id", "topic", "partition"]
OFFSET_BLOCK = 4096


def stored_position(ledger: DataFrame) -> DataFrame:
    return ledger.withColumn("position", F.coalesce("until_offset", "from_offset"))


def partition_extent(log: DataFrame) -> DataFrame:
    """Per topic partition: lowest offset, one past the highest, and count."""
    return log.groupBy(*PARTITION_KEY).agg(
        F.min("offset").alias("low_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.lit(1)).alias("messages"),
    )


def resume_positions(ledger: DataFrame, log: DataFrame | None, extent: DataFrame | None = None) -> DataFrame:
    """next_offset per (group_id, topic, partition), for every partition of
    each topic a group has entries for, whether or not it has entries.
    ``extent`` is the log's :func:`partition_extent` when already computed."""
    stored = stored_position(ledger).groupBy(*GROUP_KEY).agg(F.max("position").alias("stored"))
    group_topics = ledger.select("group_id", "topic").distinct()
    extent = (partition_extent(log) if extent is None else extent).select(*PARTITION_KEY, "low_offset")
    log_parts = group_topics.join(extent, "topic")
    rows = stored.join(log_parts, GROUP_KEY, "full")
    return rows.select(*GROUP_KEY, F.coalesce("stored", "low_offset").alias("next_offset"))


def replay_positions(ledger: DataFrame) -> DataFrame:
    """from_offset of each group's last entry per partition: highest batch_id,
    then latest committed_at, then highest from_offset."""
    last = F.max(F.struct("batch_id", "committed_at", "from_offset")).alias("_last")
    return ledger.groupBy(*GROUP_KEY).agg(last).select(
        *GROUP_KEY, F.col("_last.from_offset").alias("replay_offset"))


def offset_blocks(log: DataFrame, points: DataFrame, point: str = "point",
                  block: int = OFFSET_BLOCK) -> DataFrame:
    """One row per (topic, partition, block of ``block`` offsets) holding a
    message or a point of ``points``: ``_n`` messages, ``_lo`` and ``_hi``
    the lowest and highest offset (null without messages) and ``_offs`` the
    offsets of a block holding a point (empty otherwise).

    One pass over the log: messages are tagged when their block holds a
    point (a join with one row per such block), and a partial aggregate per
    block counts them and collects the offsets of tagged blocks only."""
    log_blocks = log.select(*PARTITION_KEY, "offset").withColumn(
        "_block", F.floor(F.col("offset") / block))
    point_blocks = (points.select(*PARTITION_KEY, F.floor(F.col(point) / block).alias("_block"))
                    .where(F.col("_block").isNotNull()).distinct().withColumn("_has", F.lit(True)))
    tagged = log_blocks.join(point_blocks, PARTITION_KEY + ["_block"], "left")
    per_block = tagged.groupBy(*PARTITION_KEY, "_block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("offset").alias("_lo"), F.max("offset").alias("_hi"),
        F.collect_list(F.when(F.col("_has"), F.col("offset"))).alias("_offs"))
    # Blocks that hold a point but no message still need their prefix.
    empty = point_blocks.select(*PARTITION_KEY, "_block", F.lit(0).cast("long").alias("_n"),
                                F.lit(None).cast("long").alias("_lo"), F.lit(None).cast("long").alias("_hi"),
                                F.array().cast("array<bigint>").alias("_offs"))
    return per_block.unionByName(empty).groupBy(*PARTITION_KEY, "_block").agg(
        F.sum("_n").alias("_n"), F.min("_lo").alias("_lo"), F.max("_hi").alias("_hi"),
        F.flatten(F.collect_list("_offs")).alias("_offs"))


def extent_from_blocks(blocks: DataFrame) -> DataFrame:
    """:func:`partition_extent` from the table of :func:`offset_blocks`."""
    return blocks.groupBy(*PARTITION_KEY).agg(
        F.min("_lo").alias("low_offset"), (F.max("_hi") + 1).alias("end_offset"),
        F.sum("_n").alias("messages")).where(F.col("messages") > 0)


def below_from_blocks(blocks: DataFrame, points: DataFrame, point: str = "point",
                      block: int = OFFSET_BLOCK) -> DataFrame:
    """Add ``below`` to ``points`` from the table of :func:`offset_blocks`.
    A point whose block was not tagged counts only earlier blocks, which is
    exact for a partition's lowest offset. A window over one row per block
    gives the messages of all earlier blocks."""
    pts = (points.select(*PARTITION_KEY, F.col(point).alias("_point"))
           .where(F.col("_point").isNotNull()).distinct()
           .withColumn("_block", F.floor(F.col("_point") / block)))
    earlier = Window.partitionBy(*PARTITION_KEY).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = blocks.select(*PARTITION_KEY, "_block", "_offs",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.coalesce(F.size(F.filter("_offs", lambda o: o < F.col("_point"))), F.lit(0))
    below = pts.join(prefix, PARTITION_KEY + ["_block"], "left").select(
        *PARTITION_KEY, F.col("_point").alias(point),
        (F.coalesce("_before", F.lit(0)) + inside).cast("long").alias("below"))
    return points.join(below, PARTITION_KEY + [point], "left").withColumn(
        "below", F.coalesce("below", F.lit(0).cast("long")))


def count_below(log: DataFrame, points: DataFrame, point: str = "point",
                block: int = OFFSET_BLOCK) -> DataFrame:
    """For each row of ``points`` (topic, partition, ``point``), add
    ``below``: the number of log messages of that partition with offset less
    than the point. Exact; gaps in offsets are not counted.

    Two passes over the log: one count per block of offsets, then only the
    messages of blocks holding a point, ranked inside their block by a
    window. With points in most blocks this is faster than collecting each
    tagged block's offsets in one pass (:func:`offset_blocks`), which suits
    few points."""
    log_blocks = log.select(*PARTITION_KEY, "offset").withColumn(
        "_block", F.floor(F.col("offset") / block))
    pts = (points.select(*PARTITION_KEY, F.col(point).alias("_point"))
           .where(F.col("_point").isNotNull()).distinct()
           .withColumn("_block", F.floor(F.col("_point") / block)))
    # Messages per block, with every block holding a point present (count 0
    # when it holds no message), then the messages of all earlier blocks.
    per_block = (log_blocks.groupBy(*PARTITION_KEY, "_block").agg(F.count(F.lit(1)).alias("_n"))
                 .unionByName(pts.select(*PARTITION_KEY, "_block", F.lit(0).cast("long").alias("_n")))
                 .groupBy(*PARTITION_KEY, "_block").agg(F.sum("_n").alias("_n")))
    earlier = Window.partitionBy(*PARTITION_KEY).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    prefix = per_block.select(*PARTITION_KEY, "_block",
                              F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # Inside a point's block: messages sorted with the points, a point sorting
    # before a message at the same offset, count messages seen so far.
    marks = pts.select(*PARTITION_KEY, "_block", F.col("_point").alias("_at"), F.lit(0).alias("_kind"))
    msgs = log_blocks.join(pts.select(*PARTITION_KEY, "_block").distinct(),
                           PARTITION_KEY + ["_block"], "left_semi").select(
        *PARTITION_KEY, "_block", F.col("offset").alias("_at"), F.lit(1).alias("_kind"))
    seen = Window.partitionBy(*PARTITION_KEY, "_block").orderBy("_at", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = (marks.unionByName(msgs)
              .withColumn("_inside", F.sum("_kind").over(seen))
              .where(F.col("_kind") == 0)
              .select(*PARTITION_KEY, "_block", F.col("_at").alias(point), "_inside"))
    below = inside.join(prefix, PARTITION_KEY + ["_block"]).select(
        *PARTITION_KEY, point, (F.col("_before") + F.col("_inside")).cast("long").alias("below"))
    return points.join(below, PARTITION_KEY + [point], "left").withColumn(
        "below", F.coalesce("below", F.lit(0).cast("long")))


def consumer_lag(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Per (group_id, topic, partition): next_offset, end_offset (one past
    the highest logged offset) and lag, the messages at or above next_offset.

    The log is read once, into the table of offset blocks tagged at the
    stored positions; it is small (one row per block of offsets) and written
    once, and the partition extent and the counts both come from it. A
    partition without stored entries resumes at its lowest offset, below
    which nothing lies."""
    spark = ledger.sparkSession
    stored = stored_position(ledger).groupBy(*GROUP_KEY).agg(F.max("position").alias("next_offset"))
    blocks = checkpoint_table(offset_blocks(log, stored, point="next_offset"), spark, "lag-blocks")
    extent = extent_from_blocks(blocks)
    positions = resume_positions(ledger, None, extent)
    below = below_from_blocks(blocks, positions, point="next_offset")
    return below.join(extent, PARTITION_KEY, "left").select(
        *GROUP_KEY, "next_offset", "end_offset",
        (F.coalesce("messages", F.lit(0)) - F.col("below")).alias("lag"))


def end_offset_at(log: DataFrame, points: DataFrame, at: str = "at",
                  chunk_seconds: int = 60) -> DataFrame:
    """For each distinct (topic, partition, ``at``) of ``points``, add
    ``end_offset``: one past the highest offset among the partition's
    messages with broker timestamp not after ``at``; null if there is none.

    Broker timestamps do not always rise with offsets, so this is a running
    maximum in time order. Time is cut into chunks per partition: the newest
    chunks before a point's own contribute their maxima through a window over
    one row per (partition, chunk), and only the messages of chunks holding a
    point are ranked row by row, so a hot partition is spread over its
    chunks."""
    width = chunk_seconds * 1_000_000
    chunk = lambda c: F.floor(F.unix_micros(F.col(c)) / width)
    msgs = log.select(*PARTITION_KEY, F.col("timestamp").alias("_t"), "offset").withColumn("_c", chunk("_t"))
    pts = points.select(*PARTITION_KEY, F.col(at).alias("_t")).where(
        F.col("_t").isNotNull()).distinct().withColumn("_c", chunk("_t"))
    chunk_max = msgs.groupBy(*PARTITION_KEY, "_c").agg(F.max("offset").alias("_cmax"))
    point_chunks = pts.select(*PARTITION_KEY, "_c").distinct()
    earlier = Window.partitionBy(*PARTITION_KEY).orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    seeds = (chunk_max.join(point_chunks, PARTITION_KEY + ["_c"], "full")
             .select(*PARTITION_KEY, "_c", F.max("_cmax").over(earlier).alias("_seed")))
    # Inside a point's chunk, messages sort before points at the same time.
    inner_msgs = msgs.join(point_chunks, PARTITION_KEY + ["_c"], "left_semi").select(
        *PARTITION_KEY, "_c", "_t", F.lit(0).alias("_kind"), "offset")
    inner_pts = pts.select(*PARTITION_KEY, "_c", "_t", F.lit(1).alias("_kind"),
                           F.lit(None).cast("long").alias("offset"))
    running = Window.partitionBy(*PARTITION_KEY, "_c").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = (inner_msgs.unionByName(inner_pts)
              .withColumn("_in", F.max("offset").over(running))
              .where(F.col("_kind") == 1))
    found = inside.join(seeds, PARTITION_KEY + ["_c"], "left").select(
        *PARTITION_KEY, F.col("_t").alias(at), (F.greatest("_in", "_seed") + 1).alias("end_offset"))
    return points.join(found, PARTITION_KEY + [at], "left")


def lag_history(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Per (group_id, topic, partition, batch_id) with entries: when the
    batch was stored (latest committed_at of its entries), next_offset (the
    highest position stored up to and including that batch), end_offset
    (one past the highest offset the log held at that time, by broker
    timestamp) and lag, the messages in [next_offset, end_offset).

    The per-batch tables (one row per stored batch and partition, small next
    to the log) are each read by several later steps, so they are written
    once to the work folder; the log is then scanned twice for the end
    offsets and twice for the counts, and the plan stays small."""
    spark = ledger.sparkSession
    batches = stored_position(ledger).groupBy(*GROUP_KEY, "batch_id").agg(
        F.max("committed_at").alias("committed_at"), F.max("position").alias("_pos"))
    # One row per stored batch of a group partition: bounded by the time span.
    upto = Window.partitionBy(*GROUP_KEY).orderBy("batch_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    stored = checkpoint_table(batches.withColumn("next_offset", F.max("_pos").over(upto)).drop("_pos"),
                              spark, "lag-batches")
    ends = end_offset_at(log, stored.select(*PARTITION_KEY, "committed_at").distinct(), at="committed_at")
    timed = checkpoint_table(stored.join(ends, PARTITION_KEY + ["committed_at"], "left"), spark, "lag-ends")
    both = F.array(F.struct(F.lit(0).alias("end"), F.col("next_offset").alias("at")),
                   F.struct(F.lit(1).alias("end"), F.col("end_offset").alias("at")))
    points = timed.select(*GROUP_KEY, "batch_id", F.explode(both).alias("_p")).select(
        *GROUP_KEY, "batch_id", F.col("_p.end").alias("_end"), F.col("_p.at").alias("point"))
    counted = count_below(log, points)
    # A null end (nothing logged yet) counts 0 below it, so the lag clamps to 0.
    lag = counted.groupBy(*GROUP_KEY, "batch_id").agg(F.greatest(
        F.sum(F.when(F.col("_end") == 1, F.col("below")).otherwise(-F.col("below"))), F.lit(0))
        .cast("long").alias("lag"))
    return timed.join(lag, GROUP_KEY + ["batch_id"]).select(
        *GROUP_KEY, "batch_id", "committed_at", "next_offset", "end_offset", "lag")


def merged_ranges(ledger: DataFrame) -> DataFrame:
    """Union of each group partition's entry ranges as disjoint [lo, hi)
    ranges; an entry without an end covers only its from_offset."""
    ranges = ledger.select(*GROUP_KEY, F.col("from_offset").alias("lo"),
                           F.coalesce("until_offset", F.col("from_offset") + 1).alias("hi")).where(
        F.col("hi") > F.col("lo")).distinct()
    order = Window.partitionBy(*GROUP_KEY).orderBy("lo", "hi")
    reach = order.rowsBetween(Window.unboundedPreceding, -1)
    islands = (ranges
               .withColumn("_reach", F.max("hi").over(reach))
               .withColumn("_new", F.when(F.col("_reach").isNull() | (F.col("lo") > F.col("_reach")), 1)
                           .otherwise(0))
               .withColumn("_island", F.sum("_new").over(order.rowsBetween(
                   Window.unboundedPreceding, Window.currentRow))))
    return islands.groupBy(*GROUP_KEY, "_island").agg(
        F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_island")


def ledger_audit(ledger: DataFrame, log: DataFrame) -> DataFrame:
    """Per (group_id, topic, partition) with entries: entries, repeated
    (rows minus distinct rows), open_entries (no until_offset) and uncovered
    (messages below the resume point inside no entry's range).

    With C(x) the number of messages below offset x and the entry ranges
    merged into disjoint [lo, hi) clipped to the resume point ``next``,
    uncovered = C(next) - sum of (C(hi) - C(lo)). All points are counted in
    one pass and summed with their sign."""
    stats = ledger.groupBy(*GROUP_KEY).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("until_offset").isNull(), 1)).alias("open_entries"))
    distinct_rows = ledger.distinct().groupBy(*GROUP_KEY).agg(F.count(F.lit(1)).alias("_distinct"))
    positions = stored_position(ledger).groupBy(*GROUP_KEY).agg(F.max("position").alias("next_offset"))
    ranges = merged_ranges(ledger).join(positions, GROUP_KEY).select(
        *GROUP_KEY, "lo", F.least("hi", "next_offset").alias("hi")).where(F.col("hi") > F.col("lo"))
    signed = (positions.select(*GROUP_KEY, F.col("next_offset").alias("point"), F.lit(1).alias("sign"))
              .unionByName(ranges.select(*GROUP_KEY, F.col("hi").alias("point"), F.lit(-1).alias("sign")))
              .unionByName(ranges.select(*GROUP_KEY, F.col("lo").alias("point"), F.lit(1).alias("sign"))))
    # Ledger-sized and read by every step of the count below: written once.
    signed = checkpoint_table(signed, ledger.sparkSession, "audit-points")
    below = count_below(log, signed.select(*PARTITION_KEY, "point").distinct())
    uncovered = signed.join(below, PARTITION_KEY + ["point"]).groupBy(*GROUP_KEY).agg(
        F.sum(F.col("sign") * F.col("below")).cast("long").alias("uncovered"))
    return (stats.join(distinct_rows, GROUP_KEY)
            .join(uncovered, GROUP_KEY, "left")
            .select(*GROUP_KEY, "entries",
                    (F.col("entries") - F.col("_distinct")).alias("repeated"),
                    "open_entries", F.coalesce("uncovered", F.lit(0).cast("long")).alias("uncovered")))


def ledger_from_batches(log: DataFrame, group_id: str, topic: str, batch_seconds: int) -> DataFrame:
    """The ledger a consumer writes when each micro-batch holds the messages
    whose timestamp falls in one ``batch_seconds`` interval: one row per
    (batch_id, partition) with the lowest offset and one past the highest.
    batch_id numbers the non-empty intervals from 0 in time order."""
    from tidelog.functions.times import batch_floor
    from tidelog.operators.ordering import global_rank

    msgs = log.where(F.col("topic") == topic).select(
        "partition", "offset", batch_floor(F.col("timestamp"), batch_seconds).alias("batch_start"))
    ranges = msgs.groupBy("batch_start", "partition").agg(
        F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))
    # One row per batch and partition, read twice below: written once so
    # that the log is scanned once.
    ranges = checkpoint_table(ranges, log.sparkSession, "ledger-ranges")
    batches = global_rank(ranges.select("batch_start").distinct(), ["batch_start"], rank="_rank")
    return ranges.join(batches, "batch_start").select(
        F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "partition",
        (F.col("_rank") - 1).alias("batch_id"), "from_offset", "until_offset")
