"""Visitors that cities share, from summaries that combine.

Each city's visitors are kept as a theta sketch. Two sketches give the visitors of either
city and of both, so any pair, also with cities added later, is compared without reading
the visits again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.plans.city import sketch_key
from tidelog.plans.messages import VISITS, topic_log
from tidelog.plans.visits import parsed_visits
from tidelog.session import checkpoint_table

# log2 of the kept hashes: a standard error below 1% of either city's visitors.
SKETCH_LG_K = 14


def city_summaries(log: DataFrame) -> DataFrame:
    """(city, visitors): a sketch of the distinct visitors of each city."""
    msgs = parsed_visits(log)
    ok = F.col("status") == "ok"
    # rejects have no city and form one group, dropped after the aggregate
    return msgs.groupBy("city").agg(
        F.theta_sketch_agg(F.when(ok, sketch_key("visitor")), SKETCH_LG_K).alias("visitors"),
        F.count_if(ok).alias("n")).where("n > 0").drop("n")


def audience_overlap(summaries: DataFrame) -> DataFrame:
    """Estimated visitors of either and of both cities, for every pair of summaries."""
    a = summaries.select(F.col("city").alias("city_a"), F.col("visitors").alias("a"))
    b = summaries.select(F.col("city").alias("city_b"), F.col("visitors").alias("b"))
    # every pair is a row of the result
    return a.join(b, F.col("city_a") < F.col("city_b")).select(
        "city_a", "city_b", F.theta_sketch_estimate(F.theta_union("a", "b", SKETCH_LG_K)).cast("double").alias("either"),
        F.theta_sketch_estimate(F.theta_intersection("a", "b")).cast("double").alias("shared"))


def city_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise each city's visitors once, then compare all pairs of cities."""
    return audience_overlap(checkpoint_table(city_summaries(topic_log(spark, tables_dir, VISITS)), spark, "city-visitors"))
