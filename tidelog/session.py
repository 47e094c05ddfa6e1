"""Session settings and the shared work folder.

Jobs never pick a machine-local scratch folder on a cluster: intermediate tables,
stream checkpoints and staged outputs live under the folder the cluster names in
``spark.checkpoint.dir``, or under the warehouse folder if it names none.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC for any text-to-time conversion done by
# Spark itself, adaptive execution for runtime join selection, partition
# coalescing and skew splitting.
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


# Removes a query's shuffle files when it has ended.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "tidelog",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false").config(
        "spark.ui.showConsoleProgress", "false")
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables: what
    ``spark.checkpoint.dir`` names, else a folder in the warehouse, which all
    executors reach as well."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    return (configured or spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/work").rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder name under the work folder for one run of a job."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def checkpoint_table(df, spark: SparkSession, label: str):
    """Write ``df`` as Parquet under the work folder and read it back.

    Cuts the lineage of a long plan so that a lost executor recomputes from
    the written table, not from the start of the job. Nothing reads the shuffle
    files of the write after that, so they are removed.
    """
    return _write_and_read(df, spark, new_run_dir(spark, label))


def _write_and_read(df: DataFrame, spark: SparkSession, path: str) -> DataFrame:
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function that writes tables as :func:`checkpoint_table` does; they are removed
    when the block ends, so nothing that is read later may depend on them."""
    made = []

    def write(df: DataFrame, label: str) -> DataFrame:
        made.append(new_run_dir(spark, label))
        return _write_and_read(df, spark, made[-1])

    try:
        yield write
    finally:
        for path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
