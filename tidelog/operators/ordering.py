"""Global ranks without a single-partition window.

A window with no partition key moves every row to one task. Instead the rows
are range-partitioned and sorted, each row takes its position within its
partition, and a table of per-partition row counts (one row per partition,
so bounded by the shuffle partition count) turns positions into global ranks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidelog.session import checkpoint_table

_ROW_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def global_rank(df: DataFrame, order: Sequence[Column | str], rank: str = "rank") -> DataFrame:
    """Add a 1-based ``rank`` following ``order`` over the whole DataFrame.
    Rows equal in every order column get distinct, interchangeable ranks.

    The sorted rows are read twice (counted per partition, then numbered), so
    they are written once to the work folder: the sort runs once, and a lost
    executor re-reads the written rows instead of sorting again."""
    placed = (df.orderBy(*order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)))
    placed = checkpoint_table(placed, df.sparkSession, "ranked")
    counts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_base"))
    ranked = placed.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank, F.col("_base") + F.col("_pos") + 1).drop("_part", "_pos", "_base")


def max_before(df: DataFrame, order: str, value: str, result: str,
               block_seconds: int = 86_400) -> DataFrame:
    """Add ``result``: the largest ``value`` over the rows whose timestamp
    ``order`` is strictly earlier than the row's own; null if none.

    Rows are cut into blocks of ``block_seconds``. Inside a block a window
    partitioned by the block takes the running maximum, and a table with one
    row per block (its maximum, so bounded by the time span divided by the
    block width, not by data volume) supplies the maximum of all earlier
    blocks. ``order`` values are expected to be distinct."""
    width = block_seconds * 1_000_000
    blocked = df.withColumn("_blk", F.floor(F.unix_micros(F.col(order)) / width))
    per_block = blocked.groupBy("_blk").agg(F.max(value).alias("_bmax"))
    earlier_blocks = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_block.select("_blk", F.max("_bmax").over(earlier_blocks).alias("_prior"))
    within = Window.partitionBy("_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (blocked.withColumn("_inner", F.max(value).over(within))
            .join(prior, "_blk")
            .withColumn(result, F.greatest("_prior", "_inner"))
            .drop("_blk", "_inner", "_prior"))
