"""Stored tables that change all at once.

A folder of stored tables holds data folders, which never change, and one small record
per commit that lists the data folders in force. A new state is visible from the moment
its record is complete; before that, and after a failure halfway, readers see the state
before it. Every record is whole, so a reader opens a single one however many there are.

One job at a time writes to such a folder; any number may read.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

_RECORD = "name string, part string, folder string, info string"


@dataclass(frozen=True)
class Entry:
    """One stored part of a table: its data folder below the root, and a note on it."""

    name: str
    part: str
    folder: str | None
    info: str | None = None


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder, none if it does not exist; nothing is opened."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    return sorted(s.getPath().getName() for s in files.listStatus(place)) if files.exists(place) else []


def current(spark: SparkSession, root: str) -> dict[tuple[str, str], Entry]:
    """The entries in force by (name, part); none before the first commit."""
    for number in reversed(folder_names(spark, f"{root}/commits")):
        record = f"{root}/commits/{number}"
        if "_SUCCESS" in folder_names(spark, record):
            return {(r["name"], r["part"]): Entry(*r) for r in spark.read.schema(_RECORD).json(record).collect()}
    return {}


def publish(spark: SparkSession, root: str, changed: list[Entry]) -> None:
    """Put all `changed` entries in force together; the others stay as they are."""
    entries = current(spark, root) | {(e.name, e.part): e for e in changed}
    earlier = folder_names(spark, f"{root}/commits")
    number = int(earlier[-1]) + 1 if earlier else 0
    rows = [(e.name, e.part, e.folder, e.info) for e in entries.values()]
    spark.createDataFrame(rows, _RECORD).coalesce(1).write.json(f"{root}/commits/{number:012d}")


def new_folder(name: str) -> str:
    """An unused data folder, relative to the root."""
    return f"data/{name}-{uuid.uuid4().hex[:12]}"


def read_parts(spark: SparkSession, root: str, entries: list[Entry], schema: str) -> DataFrame:
    """The rows of some entries; only their folders are opened."""
    folders = [f"{root}/{e.folder}" for e in entries if e.folder]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
