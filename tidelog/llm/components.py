"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.session import checkpoint_table


def _toward_smallest(links: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node around it.

    The smallest neighbour is a partial aggregate and the join a plain equi-join,
    so a node with very many links is combined in the map tasks and split in the
    join; no task holds all neighbours of a node.
    """
    around = links.select("a", "b")
    if larger_only:
        around = around.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = around.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = around.join(least, "a")
    if larger_only:
        out = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        out = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", "low"))
    return out.where("a != b").distinct()


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: (node, component).

    `links` has columns a and b of one orderable type. Nodes without a link are
    not returned. Rounds of pointing at the smallest neighbour, first among all
    larger neighbours, then among the smaller ones, end when nothing changes;
    their number grows with the logarithm of the longest chain.
    """
    spark = links.sparkSession
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b")
    stars = checkpoint_table(stars.distinct(), spark, "links")
    mark = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            break
        mark = now
        stars = _toward_smallest(_toward_smallest(stars, True), False)
        stars = checkpoint_table(stars, spark, "links")
    roots = stars.select(F.col("b").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
