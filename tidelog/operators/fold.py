"""An ordered, non-associative fold computed in parallel.

The pairwise fold ``r = first; r = trunc((r + x) / 2)`` depends on order and
is not associative, so it cannot be a partial aggregate. It is, however, a
composition of monotone integer maps that halve distances: after a few dozen
steps every 32-bit starting value lands on one of at most three results. A run
of values can therefore be summarised exactly as a small step function of the
incoming value (thresholds and outputs), plus the result when the run starts
the sequence. Summaries compose, so each key's sequence is cut into bounded
chunks, every chunk is summarised in its own task, and chunk summaries are
combined in order in rounds of bounded fan-in until one remains per key. No
task ever holds more than one chunk of a hot key.
"""

from __future__ import annotations

import sys
from bisect import bisect_right

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.session import checkpoint_table

LOW = -(2 ** 31)
HIGH = 2 ** 31 - 1
RAW_LIMIT = 40      # runs shorter than this are kept as raw values
CHUNK_ROWS = 1 << 16  # rows of one key summarised by one task
FAN_IN = 512        # summaries combined per task in each later round

# Python workers may not have this package installed: ship these helpers
# with the tasks instead of importing them there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY = T.StructType([
    T.StructField("raw", T.ArrayType(T.LongType())),
    T.StructField("start", T.LongType()),
    T.StructField("cuts", T.ArrayType(T.LongType())),
    T.StructField("outs", T.ArrayType(T.LongType())),
])


def half_step(r: int, x: int) -> int:
    """trunc((r + x) / 2), truncating toward zero."""
    s = r + x
    q = abs(s) // 2
    return q if s >= 0 else -q


class Run:
    """Summary of a run of values; either raw values or a step function."""

    __slots__ = ("raw", "start", "cuts", "outs")

    def __init__(self, raw=None, start=None, cuts=None, outs=None):
        self.raw, self.start, self.cuts, self.outs = raw, start, cuts, outs

    def first(self) -> int:
        """Result when the run starts the sequence."""
        if self.raw is not None:
            r = self.raw[0]
            for x in self.raw[1:]:
                r = half_step(r, x)
            return r
        return self.start

    def apply(self, r: int) -> int:
        """Result when the run continues from ``r``."""
        if self.raw is not None:
            for x in self.raw:
                r = half_step(r, x)
            return r
        return self.outs[bisect_right(self.cuts, r)]


def _tabulate(h) -> tuple[list[int], list[int]]:
    """Step function of a monotone map with few outputs over 32-bit inputs."""
    cuts, outs = [], [h(LOW)]
    top = h(HIGH)
    lo = LOW
    while outs[-1] < top:
        a, b = lo + 1, HIGH  # smallest r in (lo, HIGH] with h(r) > outs[-1]
        while a < b:
            mid = (a + b) // 2
            if h(mid) > outs[-1]:
                b = mid
            else:
                a = mid + 1
        cuts.append(a)
        outs.append(h(a))
        lo = a
    return cuts, outs


def compose(a: Run, b: Run) -> Run:
    """Summary of run ``a`` followed by run ``b``."""
    if a.raw is not None and b.raw is not None and len(a.raw) + len(b.raw) < RAW_LIMIT:
        return Run(raw=a.raw + b.raw)
    cuts, outs = _tabulate(lambda r: b.apply(a.apply(r)))
    return Run(start=b.apply(a.first()), cuts=cuts, outs=outs)


def summarize(values: list[int]) -> Run:
    """Summary of a run of values in order."""
    if len(values) < RAW_LIMIT:
        return Run(raw=list(values))
    head = Run(raw=list(values[:RAW_LIMIT]))
    cuts, outs = _tabulate(head.apply)
    start = head.first()
    for x in values[RAW_LIMIT:]:
        start = half_step(start, x)
        outs = [half_step(o, x) for o in outs]
        # Merge neighbours that now give the same output.
        kept_cuts, kept_outs = [], [outs[0]]
        for c, o in zip(cuts, outs[1:]):
            if o != kept_outs[-1]:
                kept_cuts.append(c)
                kept_outs.append(o)
        cuts, outs = kept_cuts, kept_outs
    return Run(start=start, cuts=cuts, outs=outs)


def _to_row(run: Run) -> dict:
    return {"raw": run.raw, "start": run.start, "cuts": run.cuts, "outs": run.outs}


def _from_row(raw, start, cuts, outs) -> Run:
    if raw is not None:
        return Run(raw=[int(v) for v in raw])
    return Run(start=int(start), cuts=[int(c) for c in cuts], outs=[int(o) for o in outs])


def _sql_fold(values: str) -> F.Column:
    """Fold of an array of values in order, with a built-in higher-order
    function; ``div`` truncates toward zero."""
    return F.expr(f"aggregate(slice({values}, 2, greatest(size({values}), 1)), {values}[0], "
                  "(r, x) -> (r + x) div 2)")


def _summarize_series(values: pd.Series) -> pd.DataFrame:
    rows = [_to_row(summarize([int(v) for v in vs])) for vs in values]
    return pd.DataFrame(rows, columns=SUMMARY.fieldNames())


def pairwise_fold(df: DataFrame, key: str, order: list[str], value: str,
                  result: str = "result", chunk_rows: int = CHUNK_ROWS,
                  fan_in: int = FAN_IN, key_counts: DataFrame | None = None) -> DataFrame:
    """One row per ``key`` with the fold of ``value`` taken in ``order``.

    ``order`` columns give a total order within each key; the last one is the
    finest (e.g. path, line_no). Values are grouped once: a key with at most
    ``chunk_rows`` values forms one group and is folded by a built-in
    expression over its sorted values; a longer key is grouped by chunks of
    its order, each chunk is summarised (Arrow-batched pandas UDF) and the
    summaries are combined in order in rounds of at most ``fan_in`` until one
    remains per key. ``key_counts`` (key, ``_n``), the number of values per
    key, saves a pass over ``df`` when the caller has already counted them;
    otherwise they are counted and written once to the work folder. Either
    way the table is small (one row per key), and when no key is longer than
    one chunk the fold is a single aggregate with no Python step."""
    spark = df.sparkSession
    *coarse, fine = order
    rows = df.select(key, *order, F.col(value).cast("long").alias("_v"))
    if key_counts is None:
        key_counts = checkpoint_table(rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n")), spark, "fold-keys")
    long_keys = key_counts.where(F.col("_n") > chunk_rows).select(key, F.lit(True).alias("_long"))
    ordered = F.array_sort(F.collect_list(F.struct(*order, "_v")))
    if long_keys.limit(1).count() == 0:
        grouped = rows.groupBy(key).agg(ordered.alias("_seq")).withColumn(
            "_vals", F.expr("transform(_seq, s -> s._v)"))
        return grouped.select(key, _sql_fold("_vals").alias(result))

    # Keys longer than one chunk: at most rows / chunk_rows of them, so the
    # tagging join broadcasts this small side once its size is measured.
    tagged = rows.join(long_keys, key, "left").withColumn("_long", F.coalesce("_long", F.lit(False)))
    is_long = F.col("_long")
    group_cols = [F.when(is_long, F.col(c)).alias(f"_g_{c}") for c in coarse]
    group_cols.append(F.when(is_long, F.floor(F.col(fine) / chunk_rows)).otherwise(F.lit(-1)).alias("_chunk"))
    # ``_long`` is an aggregate output, not a grouping key, so the two
    # filters below are not pushed under the aggregate and both branches
    # share its shuffle.
    grouped = tagged.groupBy(key, *group_cols).agg(
        F.max("_long").alias("_long"), ordered.alias("_seq")).withColumn(
        "_vals", F.expr("transform(_seq, s -> s._v)")).drop("_seq")

    short_folds = grouped.where(~is_long).select(key, _sql_fold("_vals").alias(result))

    summarize_udf = F.pandas_udf(_summarize_series, SUMMARY)
    runs = grouped.where(is_long).select(
        key, *[f"_g_{c}" for c in coarse], "_chunk", summarize_udf("_vals").alias("_s"))
    ranked = runs.select(key, F.col("_s.*"), (F.row_number().over(
        Window.partitionBy(key).orderBy(*[f"_g_{c}" for c in coarse], "_chunk")) - 1)
        .cast("long").alias("_seq"))
    # One row per chunk of a long key: written once, and its largest
    # position tells how many combining rounds are needed.
    level = checkpoint_table(ranked.select(key, "_seq", *SUMMARY.fieldNames()), spark, "fold-runs")
    level_schema = T.StructType([T.StructField(key, df.schema[key].dataType),
                                 T.StructField("_seq", T.LongType())] + list(SUMMARY.fields))
    most_runs = (level.agg(F.max("_seq")).first()[0] or 0) + 1

    def combine(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_seq", kind="stable")
        acc = None
        for raw, start, cuts, outs in zip(pdf["raw"], pdf["start"], pdf["cuts"], pdf["outs"]):
            run = _from_row(raw, start, cuts, outs)
            acc = run if acc is None else compose(acc, run)
        row = {key: pdf[key].iloc[0], "_seq": int(pdf["_seq"].iloc[0])}
        row.update(_to_row(acc))
        return pd.DataFrame([row])

    # Each round combines groups of ``fan_in`` consecutive summaries; a
    # combined row keeps the position of its first summary, so round i groups
    # positions by fan_in ** i. The last round combines the at most
    # ``fan_in`` summaries left per key.
    width, remaining = 1, most_runs
    while remaining > fan_in:
        width *= fan_in
        level = (level.withColumn("_grp", F.floor(F.col("_seq") / width))
                 .groupBy(key, "_grp").applyInPandas(combine, level_schema))
        remaining = -(-most_runs // width)
    level = level.groupBy(key).applyInPandas(combine, level_schema)
    long_folds = level.select(key, F.coalesce("start", _sql_fold("raw")).alias(result))
    return short_folds.unionByName(long_folds)
