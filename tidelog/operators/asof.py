"""As-of lookup: the value a key had at a given time.

For each fact (key, time) find the value of the newest version of that key
with version time not above the fact's time. Spark has no as-of join, and a
plain key join pairs every fact with every version of its key. Instead facts
and versions are cut into time chunks per key: inside a chunk a running
``last`` over facts and versions sorted by time gives the answer when a
version precedes the fact in the same chunk; otherwise the answer is the
newest version of any earlier chunk, found with a window over one row per
(key, chunk). A hot key is spread over its chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CHUNK_MS = 3_600_000


def asof_lookup(facts: DataFrame, versions: DataFrame, key: str, fact_ms: str,
                version_key: str, version_ms: str, value: str, result: str,
                chunk_ms: int = CHUNK_MS) -> DataFrame:
    """Add ``result`` to ``facts``: the ``value`` of the newest version whose
    ``version_key`` equals the fact's ``key`` and whose ``version_ms`` is not
    above ``fact_ms``; null if none."""
    fact_cols = facts.columns
    f = facts.select(F.col(key).alias("_k"), F.col(fact_ms).alias("_t"),
                     F.struct(*[F.col(c) for c in fact_cols]).alias("_fact")).withColumn(
        "_chunk", F.floor(F.col("_t") / chunk_ms))
    v = versions.select(F.col(version_key).alias("_k"), F.col(version_ms).alias("_t"),
                        F.col(value).alias("_val")).withColumn(
        "_chunk", F.floor(F.col("_t") / chunk_ms))
    ver_type = "struct<t:bigint,v:string>"
    fact_type = f.schema["_fact"].dataType
    # Inside each (key, chunk): versions sort before facts at the same time.
    rows = (v.select("_k", "_chunk", "_t", F.lit(0).alias("_kind"),
                     F.struct(F.col("_t").cast("long").alias("t"),
                              F.col("_val").cast("string").alias("v")).alias("_ver"),
                     F.lit(None).cast(fact_type).alias("_fact"))
            .unionByName(f.select("_k", "_chunk", "_t", F.lit(1).alias("_kind"),
                                  F.lit(None).cast(ver_type).alias("_ver"), "_fact")))
    running = Window.partitionBy("_k", "_chunk").orderBy("_t", "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = (rows.withColumn("_in", F.last("_ver", ignorenulls=True).over(running))
              .where(F.col("_kind") == 1).select("_k", "_chunk", "_fact", "_in"))
    # Newest version of each earlier chunk of the key: one row per (key, chunk).
    chunk_last = v.groupBy("_k", "_chunk").agg(F.max(F.struct(
        F.col("_t").cast("long").alias("t"), F.col("_val").cast("string").alias("v"))).alias("_last"))
    fact_chunks = f.select("_k", "_chunk").distinct()
    earlier = Window.partitionBy("_k").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    seeds = (chunk_last.join(fact_chunks, ["_k", "_chunk"], "full")
             .withColumn("_seed", F.max("_last").over(earlier))
             .select("_k", "_chunk", "_seed"))
    found = inside.join(seeds, ["_k", "_chunk"], "left")
    return found.select(*[F.col(f"_fact.{c}").alias(c) for c in fact_cols],
                        F.coalesce(F.col("_in.v"), F.col("_seed.v")).alias(result))
