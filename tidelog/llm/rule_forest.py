"""Quality rules, and an isolation forest over their statistics.

Each document gets the counts that quality rules look at. Fixed rules reject the plain
cases. An isolation forest sees the counts as shares: documents that random splits
separate after few steps are unusual. How short a path is too short is read from
labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import words
from tidelog.session import checkpoint_table

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
PRIOR_WORDS = 100
TREES = 100
TREE_ROWS = 256
MAX_LOSS = 0.005
SEED = 17

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
MORE = ["n_upper", "n_punctuation"]

_SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
_PUNCTUATION = np.isin(np.arange(256), list(b"!\"'(),-./:;?@[\\]^_`{}~+="))


def rule_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """The counts of `COUNTS` and `MORE` for each text; null texts count as empty."""
    found = words.Texts(texts)
    data, text = found.data, found.doc_of_word()
    salt = words.mix(np.arange(found.size, dtype=np.uint64) + np.uint64(1))

    # lines with a word, equal to an earlier line of the text, byte for byte
    feeds = np.flatnonzero(data == 10)
    start = np.unique(np.concatenate((found.bounds[:-1], feeds + 1)))
    start = start[start < len(data)]
    end = np.searchsorted(feeds, start)
    end = np.minimum(np.append(feeds, len(data))[end], found.bounds[np.searchsorted(found.bounds, start, side="right")])
    filled = np.searchsorted(found.start, end) > np.searchsorted(found.start, start)
    start, end = start[filled], end[filled]
    line_text = np.searchsorted(found.bounds, start, side="right") - 1
    keys = found.hashes(start, end) ^ salt[line_text]
    again = np.ones(len(keys), dtype=bool)
    again[np.unique(keys, return_index=True)[1]] = False

    windows = words.window_starts(found.first, REPEAT_WINDOW)
    keys = words.SequenceHashes(found.word_hashes()).of(windows, windows + REPEAT_WINDOW) ^ salt[text[windows]]
    repeats = words.covered(windows[words.repeated(keys)], REPEAT_WINDOW, len(text))

    per_text = lambda where: np.bincount(where, minlength=found.size)
    return {
        "n_words": found.n_words,
        "word_chars": found.total_by_text(found.in_word & ((data & 0xC0) != 0x80)),
        "n_symbols": found.total_by_text(_SYMBOLS[data]),
        "n_dup_lines": per_text(line_text[again]),
        "n_repeat_words": per_text(text[repeats]),
        "n_upper": found.total_by_text((data >= 65) & (data <= 90)),
        "n_punctuation": found.total_by_text(_PUNCTUATION[data]),
    }


def count_table(docs: DataFrame, key: str, text: str) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                counts = rule_counts(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("key"), *(pa.array(counts[c].astype(np.int64)) for c in COUNTS + MORE)],
                    ["key", *COUNTS, *MORE])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, "
                           + ", ".join(f"{c} long" for c in COUNTS + MORE))


def shares(counts: dict[str, np.ndarray]) -> np.ndarray:
    """The statistics that the forest splits: counts relative to the text's size.

    `PRIOR_WORDS` usual words are added to every text, so that a few capitals do not
    make a short text unusual. Repeats are left to the fixed rule: good texts repeat a
    headline or a licence line, and random splits would isolate them for it."""
    n = counts["n_words"] + PRIOR_WORDS
    chars = counts["word_chars"] + 5.0 * PRIOR_WORDS
    return np.column_stack([
        np.log(chars / n), counts["n_symbols"] / n, counts["n_upper"] / chars, counts["n_punctuation"] / n])


def _expected_path(n: np.ndarray | int) -> np.ndarray:
    """Mean path length of an unsuccessful search in a random tree of n rows."""
    n = np.maximum(np.asarray(n, dtype=float), 1)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / n, (n > 1) * 1.0)


@dataclass
class Forest:
    """Trees as arrays: split column (-1: leaf), split value, children, path length."""

    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]
    rows: int

    @classmethod
    def grow(cls, sample: np.ndarray, trees: int, rows: int, seed: int) -> Forest:
        rng = np.random.default_rng(seed)
        grown = []
        rows = min(rows, len(sample))
        depth = int(np.ceil(np.log2(max(rows, 2))))
        for _ in range(trees):
            column, value, child, path = [], [], [], []
            waiting = [(sample[rng.choice(len(sample), rows, replace=False)], 0)]
            while len(column) < len(waiting):
                part, level = waiting[len(column)]
                low, high = (part.min(axis=0), part.max(axis=0)) if len(part) else (np.zeros(1), np.zeros(1))
                open_columns = np.flatnonzero(high > low)
                if level >= depth or not len(open_columns):
                    column.append(-1), value.append(0.0), child.append(0)
                    path.append(level + float(_expected_path(len(part))))
                    continue
                pick = int(rng.choice(open_columns))
                cut = float(rng.uniform(low[pick], high[pick]))
                column.append(pick), value.append(cut), child.append(len(waiting)), path.append(0.0)
                left = part[:, pick] <= cut
                waiting += [(part[left], level + 1), (part[~left], level + 1)]
            grown.append(tuple(map(np.array, (column, value, child, path))))
        return cls(grown, rows)

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Anomaly from 0 to 1: near 1 if isolated at once, 0.5 for usual rows."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for column, value, child, path in self.trees:
            node = np.zeros(len(rows), dtype=np.int64)
            while (inner := column[node] >= 0).any():
                go = node[inner]
                node[inner] = child[go] + (rows[every[inner], column[go]] > value[go])
            total += path[node]
        return 2.0 ** (-total / len(self.trees) / max(float(_expected_path(self.rows)), 1e-9))


def _base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "quality", max_loss: float = MAX_LOSS) -> DataFrame:
    """Rule counts of every document and whether to keep it.

    The forest grows from TREES * TREE_ROWS documents that pass the fixed rules, drawn
    by a hash of key and counts. The threshold is the lowest anomaly that rejects no
    more than `max_loss` of the documents labelled 1; it is set so that nothing is
    rejected if there are none. Returns the key, the columns of `COUNTS`,
    `base_failed`, `kept` and `anomaly`, one row per input row. Null and empty texts
    have no words and fail. Rows without a key are judged like others. Other columns
    are not read.
    """
    spark = docs.sparkSession
    table = checkpoint_table(count_table(docs, key, text).withColumn("base_failed", _base_failed()), spark, "rule-counts")
    passed, n_rows = table.where("not base_failed"), TREES * TREE_ROWS
    draw = F.xxhash64(F.lit(SEED), "key", *COUNTS)
    # hashes are even, so the smallest are below this; without it every task sends its first n_rows
    most = int(2 ** 64 * min(1.0, 1.2 * n_rows / max(1, passed.count()))) - 2 ** 63 - 1
    drawn = passed.where(draw <= most).orderBy(draw).limit(n_rows)
    sample = drawn.select(*COUNTS, *MORE).toPandas()
    if not len(sample):
        return _verdict(table.withColumn("anomaly", F.lit(0.5)), key, None)
    forest = spark.sparkContext.broadcast(
        Forest.grow(shares({c: sample[c].to_numpy() for c in sample}), TREES, TREE_ROWS, SEED))

    @F.pandas_udf("double")
    def anomaly(*counts):
        return pd.Series(forest.value.score(shares({c: x.to_numpy() for c, x in zip(COUNTS + MORE, counts)})))

    scored = checkpoint_table(table.withColumn("anomaly", anomaly(*COUNTS, *MORE)), spark, "rule-scores")
    good = labels.where(F.col(label) == 1).select(F.col(key).alias("key")).distinct()
    curve = scored.where("not base_failed").join(good, "key", "left_semi").groupBy(
        F.floor(F.col("anomaly") * 2000).alias("step")).count().orderBy(F.desc("step")).collect()
    allowed, limit = max_loss * sum(r["count"] for r in curve), None
    for row in curve:
        allowed -= row["count"]
        if allowed < 0:
            limit = (row["step"] + 1) / 2000
            break
    return _verdict(scored, key, limit)


def _verdict(scored: DataFrame, key: str, limit: float | None) -> DataFrame:
    usual = F.lit(True) if limit is None else F.col("anomaly") < limit
    return scored.select(F.col("key").alias(key), *COUNTS, "base_failed",
                         (~F.col("base_failed") & usual).alias("kept"), "anomaly")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                 spark.read.parquet(f"{tables_dir}/labels.parquet"))
