"""Exact percentiles per group without holding a group's values in one task.

Rows are first counted per (group, value); the count is a partial aggregate,
so map tasks combine their rows before the shuffle and a hot group arrives as
one row per distinct value. A window over each group's distinct values, in
value order, gives the running count, and the percentile is the smallest
value whose running count reaches its nearest rank ``ceil(p * n / 100)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_rank_percentiles(df: DataFrame, by: Sequence[str], value: str,
                             percents: Sequence[int] = (50, 95, 99),
                             count: str = "messages") -> DataFrame:
    """One row per group of ``by``: ``count`` (non-null values) and one
    column ``p<N>`` per whole percent N, the nearest-rank percentile of
    ``value``. Null values are not counted."""
    by = list(by)
    # Nulls are counted out inside the aggregate and dropped after it: a
    # filter on the grouping column before it would be pushed into the scan
    # and copy the whole parsing of ``value`` into the filter.
    per_value = (df.groupBy(*by, value).agg(F.count(value).alias("_n"))
                 .where(F.col("_n") > 0))
    group = Window.partitionBy(*by)
    running = group.orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = (per_value.withColumn("_run", F.sum("_n").over(running))
              .withColumn("_total", F.sum("_n").over(group)))
    picks = [F.min(F.when(F.col("_run") >= F.expr(f"({p} * _total + 99) div 100"), F.col(value)))
             .alias(f"p{p}") for p in percents]
    return ranked.groupBy(*by).agg(F.max("_total").alias(count), *picks)
