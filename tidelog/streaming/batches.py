"""Per-batch and running outputs of streaming queries.

Outputs are append-only: every attempt of a micro-batch writes a new folder
``<sink>/batch_id=<n>/attempt=<time-ordered id>``, and readers take the latest
complete attempt of each batch. A batch that Spark re-runs after a failure
therefore replaces, never adds to, its earlier output, and nothing is ever
deleted.

Results that add up over batches are merged now and then into one table below
``<sink>/_merged``, so that reading them opens that table and the batches since,
however long the stream has run.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidelog.sources.commits import Entry, current, folder_names, new_folder, publish

# Micro-batches after which the batches so far are merged into one table.
MERGE_EVERY = 100
# Parts that the state of a running aggregate is kept in, at most. Every micro-batch opens
# and saves each part, however few rows it brings.
STATE_PARTS = 24
_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

BatchFn = Callable[[DataFrame, int], DataFrame]


def attempt_id() -> str:
    """Time-ordered, unique name of one write attempt."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def batch_folder(sink_dir: str, batch_id: int) -> str:
    return f"{sink_dir.rstrip('/')}/batch_id={batch_id}/attempt={attempt_id()}"


def write_batch(df: DataFrame, sink_dir: str, batch_id: int) -> None:
    """Write one attempt of a batch's output into a new folder."""
    df.write.mode("errorifexists").parquet(batch_folder(sink_dir, batch_id))


def latest_attempts(rows: DataFrame, batch: Sequence[str] = ("batch_id",)) -> DataFrame:
    """Rows of the latest attempt of each batch (one small row per batch
    decides), without the attempt column. ``batch``: the columns that name one."""
    latest = rows.select(*batch, "attempt").distinct().groupBy(*batch).agg(
        F.max("attempt").alias("attempt"))
    return rows.join(latest, [*batch, "attempt"]).drop("attempt")


def _writer(stream_df: DataFrame, checkpoint_dir: str, trigger: dict | None, name: str | None):
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    if name:
        writer = writer.queryName(name)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer


def start_per_batch(stream_df: DataFrame, batch_fn: BatchFn, sink_dir: str, checkpoint_dir: str,
                    trigger: dict | None = None, console_rows: int = 0,
                    side_outputs: list[Callable[[DataFrame, int], None]] | None = None,
                    after_output: Callable[[DataFrame, int], None] | None = None,
                    name: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Run ``batch_fn`` on each micro-batch on its own (nothing carries over).

    The batch result is computed once and persisted for all outputs: printed
    (``console_rows`` > 0), written to ``sink_dir``, passed to each side
    output (e.g. a topic publisher). ``after_output`` runs last, on the raw
    batch, once every output succeeded (e.g. recording offsets)."""

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        result = batch_fn(batch_df, batch_id).persist()
        try:
            if console_rows:
                result.show(console_rows, truncate=False)
            write_batch(result, sink_dir, batch_id)
            for output in side_outputs or []:
                output(result, batch_id)
        finally:
            result.unpersist()
        if after_output is not None:
            after_output(batch_df, batch_id)

    return _writer(stream_df, checkpoint_dir, trigger, name).outputMode(output_mode).foreachBatch(handle).start()


def start_running_aggregate(aggregated: DataFrame, sink_dir: str, checkpoint_dir: str,
                            trigger: dict | None = None, console_rows: int = 0,
                            name: str | None = None, keys: list[str] | None = None,
                            merge_every: int = MERGE_EVERY, state_parts: int = STATE_PARTS) -> StreamingQuery:
    """Keep a streaming aggregate in checkpointed state; each batch writes the
    rows it changed (update mode) into its own folder. The current result is
    the newest row per key, see :func:`read_running`. With ``keys``, batches are
    merged as the stream goes on. The state has ``state_parts`` parts, or as many as
    the session's shuffles if those are fewer; a restart keeps the first start's number."""

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        if keys and batch_id and batch_id % merge_every == 0:
            merge_batches(batch_df.sparkSession, sink_dir, batch_id, lambda rows: newest_rows(rows, keys))
        if console_rows:
            batch_df.show(console_rows, truncate=False)
        write_batch(batch_df, sink_dir, batch_id)

    writer = _writer(aggregated, checkpoint_dir, trigger, name).outputMode("update").foreachBatch(handle)
    conf = aggregated.sparkSession.conf
    before = conf.get(_SHUFFLE_PARTITIONS)
    conf.set(_SHUFFLE_PARTITIONS, str(min(int(before), state_parts)))
    try:
        return writer.start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS, before)


def read_per_batch(spark: SparkSession, sink_dir: str) -> DataFrame:
    """All per-batch outputs (latest attempt of each batch), with ``batch_id``."""
    return latest_attempts(spark.read.parquet(sink_dir))


def merge_batches(spark: SparkSession, sink_dir: str, before: int, merge: Callable[[DataFrame], DataFrame]) -> None:
    """Write what ``merge`` makes of all batches below ``before`` as one table.

    Called while batch ``before`` runs, when Spark has recorded the earlier ones as done
    and will not run them again. ``merge`` keeps the column ``batch_id``. The table
    counts only once it is complete; a merge that fails changes nothing.
    """
    folder = new_folder("batches")
    merge(read_batches(spark, sink_dir, before)).write.parquet(f"{sink_dir}/_merged/{folder}")
    publish(spark, f"{sink_dir}/_merged", [Entry("batches", "", folder, str(before))])


def read_batches(spark: SparkSession, sink_dir: str, before: int | None = None) -> DataFrame:
    """The merged table and all batches after it (and below ``before``), with ``batch_id``."""
    merged = current(spark, f"{sink_dir}/_merged").get(("batches", ""))
    first = int(merged.info) if merged else 0
    numbers = [int(n.split("=")[1]) for n in folder_names(spark, sink_dir) if n.startswith("batch_id=")]
    later = [f"{sink_dir}/batch_id={n}" for n in numbers if n >= first and (before is None or n < before)]
    parts = [spark.read.parquet(f"{sink_dir}/_merged/{merged.folder}")] if merged else []
    if later or not merged:
        parts.append(latest_attempts(spark.read.option("basePath", sink_dir).parquet(*later)))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def newest_rows(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row that the latest batch wrote."""
    values = [c for c in rows.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct("batch_id", *values), "batch_id").alias("_newest")
    return rows.groupBy(*keys).agg(newest).select(*keys, "_newest.*")


def summed_rows(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Per key, the sum of ``value`` over the batches."""
    return rows.groupBy(*keys).agg(F.sum(value).alias(value), F.max("batch_id").alias("batch_id"))


def read_running(spark: SparkSession, sink_dir: str, keys: list[str]) -> DataFrame:
    """Current rows of a running aggregate."""
    return newest_rows(read_batches(spark, sink_dir), keys).drop("batch_id")


def read_totals(spark: SparkSession, sink_dir: str, keys: list[str], value: str) -> DataFrame:
    """Sums of ``value`` over all batches, for outputs that hold differences."""
    return summed_rows(read_batches(spark, sink_dir), keys, value).drop("batch_id")


def run_until_idle(query: StreamingQuery) -> None:
    """Process everything available, then stop (for ``availableNow`` runs)."""
    query.awaitTermination()
    query.stop()
