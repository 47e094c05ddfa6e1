"""Removal of passages that an earlier document holds, by level-wise doubling.

A window of `size` words can only repeat if the windows of half that length inside it
repeat. Of every `size` words one half-length window is looked at: the one with the
smallest hash, which is the same wherever the same `size` words stand. Only where such
half windows occur in several documents are they extended to the full length.

Neighbouring full windows around one half window form a region. A region that stands
unchanged in an earlier document needs no closer look, which settles copies region by
region; the windows themselves are compared only within the first holder of each region.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import words
from tidelog.session import checkpoint_table

WINDOW = 50


def _sliding(values: np.ndarray, size: int, best: np.ufunc) -> np.ndarray:
    """best of values[i : i + size] for each i, by doubling."""
    out, done = values, 1
    while done < size:
        step = min(done, size - done)
        out = best(out[:-step], out[step:])
        done += step
    return out


class Regions:
    """The full windows of a batch, each with its smallest half window and its region."""

    def __init__(self, texts: pa.Array, size: int):
        self.found = words.Texts(texts)
        self.start = words.window_starts(self.found.first, size)
        self.size = size
        self.hashes = words.SequenceHashes(self.found.word_hashes())
        if not len(self.start):
            self.half = np.zeros(0, np.uint64)
            self.first = self.last = np.zeros(0, np.int64)
            self.region = np.zeros(0, np.uint64)
            return
        half = size // 2
        at = np.arange(len(self.found.start) - half + 1)
        smallest = _sliding(self.hashes.of(at, at + half), size - half + 1, np.minimum)
        self.half = smallest[self.start]
        new = np.ones(len(self.start), dtype=bool)
        new[1:] = (self.half[1:] != self.half[:-1]) | (np.diff(self.start) != 1)
        self.first = np.flatnonzero(new)
        self.last = np.append(self.first[1:], len(self.start)) - 1
        self.region = self.hashes.of(self.start[self.first], self.start[self.last] + size)

    def windows(self, picked: np.ndarray) -> np.ndarray:
        """Numbers of the windows in the picked regions."""
        return words.ranges(self.first[picked], (self.last - self.first + 1)[picked])

    def full(self, window: np.ndarray) -> np.ndarray:
        return self.hashes.of(self.start[window], self.start[window] + self.size)

    def text_of(self, window: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.found.first, self.start[window], side="right") - 1


def _members(lists: pa.Array, text: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each value is in the list of its text; a null list is empty."""
    flat = np.asarray(lists.flatten(), dtype=np.int64).view(np.uint64)
    owner = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths().fill_null(0)))
    salt = lambda x: words.mix(x.astype(np.uint64) + np.uint64(1))
    return np.isin(values ^ salt(text), flat ^ salt(owner))


def _region_table(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = Regions(part.column("text"), size)
                text = found.text_of(found.first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(text)), pa.array(found.half[found.first].view(np.int64)),
                     pa.array(found.region.view(np.int64))], ["key", "half", "region"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text").mapInArrow(run, f"key {kind}, half long, region long")


def _window_table(docs: DataFrame, size: int) -> DataFrame:
    """Hashes of the full windows in the wanted regions of each document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = Regions(part.column("text"), size)
                picked = _members(part.column("wanted"), found.text_of(found.first), found.region)
                window = found.windows(picked)
                yield pa.RecordBatch.from_arrays(
                    [part.column("key").take(pa.array(found.text_of(window))),
                     pa.array(found.full(window).view(np.int64))], ["key", "window"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.select("key", "text", "wanted").mapInArrow(run, f"key {kind}, window long")


def _shortened(docs: DataFrame, size: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = Regions(part.column("text"), size)
                gone = np.zeros(len(found.start), dtype=bool)
                if part.column("regions").null_count < len(part):
                    gone[found.windows(_members(part.column("regions"), found.text_of(found.first), found.region))] = True
                if part.column("windows").null_count < len(part):
                    rest = np.flatnonzero(~gone)
                    gone[rest] = _members(part.column("windows"), found.text_of(rest), found.full(rest))
                total = len(found.found.start)
                keep = ~words.covered(found.start[gone], size, total)
                left = np.concatenate(([0], np.cumsum(keep)))[found.found.first]
                data, start, end = found.found.joined(keep)
                texts = [data[start[a]: end[b - 1]].decode() if b > a else ""
                         for a, b in zip(left[:-1].tolist(), left[1:].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), pa.array(texts, pa.string()), pa.array(found.found.n_words),
                     pa.array(found.found.n_words - np.diff(left))], ["key", "text", "n_words", "n_removed"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, text string, n_words long, n_removed long")


def drop_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           size: int = WINDOW) -> DataFrame:
    """Remove every word in a window of `size` words that a smaller key also holds.

    Windows are judged on the input, not on what is left of it, and stay within one
    document; repeats inside a document stay. `size` is even. Returns the key column,
    `text` (the kept words joined by one space), `n_words` and `n_removed`, one row per
    input row. Null and empty texts have no words. Rows without a key stay whole and
    remove nothing elsewhere; rows that share a key remove nothing from each other.
    Other columns are not read.
    """
    if size < 2 or size % 2:
        raise ValueError("size must be even")
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    known = rows.where("key is not null")
    regions = checkpoint_table(_region_table(known, size), spark, "regions")
    halves = regions.groupBy("half").agg(F.min("key").alias("a"), F.max("key").alias("b")).where("a < b")
    shared = checkpoint_table(regions.join(halves, "half", "left_semi").select("key", "region"), spark, "shared-regions")
    holders = checkpoint_table(shared.groupBy("region").agg(F.min("key").alias("low")), spark, "region-holders")
    copied = shared.join(holders, "region").where("low < key").groupBy("key").agg(
        F.collect_set("region").alias("regions"))

    wanted = holders.groupBy(F.col("low").alias("key")).agg(F.collect_set("region").alias("wanted"))
    windows = checkpoint_table(_window_table(known.join(wanted, "key"), size), spark, "passage-windows")
    least = windows.groupBy("window").agg(F.min("key").alias("low"), F.max("key").alias("high")).where("low < high")
    single = windows.join(least, "window").where("low < key").groupBy("key").agg(
        F.collect_set("window").alias("windows"))
    marks = copied.join(single, "key", "full")
    return _shortened(rows.join(marks, "key", "left"), size).withColumnRenamed("key", key)


def passage_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones: word counts
    and the SHA-256 of the kept words joined by one space."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return drop_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
