"""Text files as lines.

Batch inputs are tables of (path, line_no, value). Raw files are read with
``read.text`` (never the CSV reader, which honours quotes and turns empty
fields into nulls), keeping the file path and a within-file order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the files under ``path``: (path, block, value). ``block`` and
    the row order within a split give file order."""
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("position"),
        "value",
    )


def text_lines(spark: SparkSession, path: str, schema: str | None = None,
               parts_of: Sequence[str] = ("path",)) -> DataFrame:
    """Lines of the text files under ``path`` as a line table: (path,
    line_no, value), line_no counting from 1 in each file, plus any partition
    columns of the folder layout (typed by ``schema``, e.g. ``'value string,
    day date'``, when given). A text that was written as several files is
    numbered through them in name order when ``parts_of`` names the partition
    columns that tell texts apart.

    A large file is read as several splits in parallel. Each line belongs to
    the split where it starts, and the rows of one split are consecutive in
    their task, so a row's place in its split is its id minus the split's
    first id. A table with one row per split (its first id and line count;
    bounded by file size over split size) gives the lines of all earlier
    splits of the same file."""
    raw = (spark.read.schema(schema) if schema else spark.read).text(path)
    extra = [c for c in raw.columns if c != "value"]
    rows = raw.select(F.col("_metadata.file_path").alias("path"),
                      F.col("_metadata.file_block_start").alias("_split"),
                      F.monotonically_increasing_id().alias("_id"), "value", *extra)
    splits = rows.groupBy(*dict.fromkeys(["path", "_split", *parts_of])).agg(
        F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*parts_of).orderBy("path", "_split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("path", "_split", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    line_no = (F.col("_before") + F.col("_id") - F.col("_first") + 1).alias("line_no")
    return rows.join(starts, ["path", "_split"]).select("path", line_no, "value", *extra)


def file_line_stream(spark: SparkSession, directory: str, files_per_batch: int = 1,
                     glob: str | None = None) -> DataFrame:
    """Stream the lines of files appearing in ``directory``, one file per
    micro-batch by default, in file-name order: (path, value)."""
    reader = spark.readStream.format("text").option("maxFilesPerTrigger", files_per_batch)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(directory).select(F.col("_metadata.file_path").alias("path"), "value")


def socket_line_stream(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream lines received from a TCP peer: (value)."""
    return (spark.readStream.format("socket").option("host", host)
            .option("port", port).load())


def line_table_stream(spark: SparkSession, directory: str, files_per_batch: int = 1) -> DataFrame:
    """Stream a folder of Parquet line tables (path, line_no, value), one file
    per micro-batch."""
    from tidelog.tables import LINES

    return (spark.readStream.schema(LINES).option("maxFilesPerTrigger", files_per_batch)
            .parquet(directory))
