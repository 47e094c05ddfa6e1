"""Document quality by attention over passages.

A document is a bag of passages of `PASSAGE_WORDS` words, and only the document has a
label. Each passage is encoded by how often classes of characters follow each other,
and by how often words repeat. A small network embeds the passages and learns, by
gated attention, how much each one counts; the weighted mean is scored. The network is
fitted on a bounded sample of labelled documents and then scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import words

PASSAGE_WORDS = 64
SAMPLE_DOCS = 4000
HIDDEN = 24
EPOCHS = 40
SEED = 11
THRESHOLD = 0.7
COUNTED_BYTES = 1 << 18  # of text, in one step

# Classes of bytes: white space, capitals, small letters, digits, bytes beyond ASCII,
# and each ASCII mark by itself in one of eleven groups.
_GROUPS = [b" \t\x0b\x0c\r", b"\n", bytes(range(65, 91)), bytes(range(97, 123)), bytes(range(48, 58)),
           bytes(range(128, 256)), b".,;:", b"!?", b"#", b"*", b"$%", b"&", b"|", b"<>", b"\"'()-/"]
_CLASS = np.full(256, len(_GROUPS), dtype=np.int64)
for _number, _group in enumerate(_GROUPS):
    _CLASS[list(_group)] = _number
_CLASSES = len(_GROUPS) + 1
FEATURES = _CLASSES * _CLASSES + 3


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage and the number of passages of each text. A text
    without words has one passage of zeros."""
    found = words.Texts(texts)
    count = np.maximum(-(-found.n_words // PASSAGE_WORDS), 1)
    bag = np.repeat(np.arange(found.size), count)
    order = words.ranges(np.zeros(found.size, np.int64), count)
    out = np.zeros((len(bag), FEATURES), dtype=np.float32)
    if not len(found.start):
        return out, count
    text = found.doc_of_word()
    base = np.cumsum(count) - count
    passage = base[text] + (np.arange(len(text)) - found.first[text]) // PASSAGE_WORDS
    # every byte belongs to the passage of the last word that began before it
    opened = np.flatnonzero(np.diff(passage, prepend=-1))
    begin = found.start[opened]
    fresh = (order[passage[opened]] == 0)
    begin = np.where(fresh, found.bounds[text[opened]], begin)
    table = np.zeros(len(bag) * _CLASSES * _CLASSES, dtype=np.int64)
    for low in range(int(begin[0]) + 1, len(found.data), COUNTED_BYTES):
        # each byte of this part with the one before it
        data = _CLASS[found.data[low - 1: low + COUNTED_BYTES]]
        ends = np.clip(np.append(begin, len(found.data)), low, low + len(data) - 1)
        first = np.repeat(passage[opened], np.diff(ends)) * (_CLASSES * _CLASSES)
        counts = np.bincount(first - first[0] + data[:-1] * _CLASSES + data[1:])
        table[first[0]: first[0] + len(counts)] += counts
    table = table.reshape(len(bag), -1)
    out[:, :-3] = np.sqrt(table / np.maximum(table.sum(axis=1, keepdims=True), 1))
    hashes = found.word_hashes()
    size = np.maximum(np.bincount(passage, minlength=len(bag)), 1)
    same = np.zeros(len(text), dtype=bool)
    same[1:] = (hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])
    again = words.repeated(hashes ^ words.mix(passage.astype(np.uint64) + np.uint64(1)))
    out[:, -3] = np.bincount(passage[same], minlength=len(bag)) / size
    out[:, -2] = np.bincount(passage[again], minlength=len(bag)) / size
    out[:, -1] = np.log1p(size) / 5
    return out, count


class AttentionNetwork:
    """Embedding tanh(x E), gated attention softmax(w (tanh(h V) * sigmoid(h U))), and a
    logistic score of the weighted mean."""

    def __init__(self, features: int, seed: int):
        rng = np.random.default_rng(seed)
        shape = {"E": (features, HIDDEN), "V": (HIDDEN, HIDDEN), "U": (HIDDEN, HIDDEN), "w": (HIDDEN,), "c": (HIDDEN,)}
        self.p = {k: rng.normal(0, 1 / np.sqrt(s[0]), s).astype(np.float32) for k, s in shape.items()}
        self.p |= {"e": np.zeros(HIDDEN, np.float32), "b": np.zeros(1, np.float32)}
        self.mean, self.scale = np.zeros(features, np.float32), np.ones(features, np.float32)

    def forward(self, x: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, dict[str, np.ndarray]]:
        p, start = self.p, np.cumsum(count) - count
        x = np.clip((x - self.mean) / self.scale, -5, 5)
        h = np.tanh(x @ p["E"] + p["e"])
        t, g = np.tanh(h @ p["V"]), 1 / (1 + np.exp(-(h @ p["U"])))
        a = (t * g) @ p["w"]
        a = np.exp(a - np.repeat(np.maximum.reduceat(a, start), count))
        a = a / np.repeat(np.add.reduceat(a, start), count)
        z = np.add.reduceat(a[:, None] * h, start)
        score = 1 / (1 + np.exp(-np.clip(z @ p["c"] + p["b"], -30, 30)))
        return score, {"x": x, "h": h, "t": t, "g": g, "a": a, "z": z}

    def gradients(self, x: np.ndarray, count: np.ndarray, label: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        score, s = self.forward(x, count)
        p, start = self.p, np.cumsum(count) - count
        d = (score - label) * weight / len(label)
        dz = np.repeat(d[:, None] * p["c"], count, axis=0)
        da = (dz * s["h"]).sum(axis=1)
        da = s["a"] * (da - np.repeat(np.add.reduceat(da * s["a"], start), count))
        dv = da[:, None] * p["w"] * s["g"] * (1 - s["t"] ** 2)
        du = da[:, None] * p["w"] * s["t"] * s["g"] * (1 - s["g"])
        dh = (s["a"][:, None] * dz + dv @ p["V"].T + du @ p["U"].T) * (1 - s["h"] ** 2)
        return {"E": s["x"].T @ dh, "e": dh.sum(axis=0), "V": s["h"].T @ dv, "U": s["h"].T @ du,
                "w": (s["t"] * s["g"]).T @ da, "c": s["z"].T @ d, "b": d.sum(keepdims=True)}

    def fit(self, bags: list[np.ndarray], label: np.ndarray, seed: int) -> None:
        """Adam steps on batches of 64 documents."""
        rng = np.random.default_rng(seed)
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(axis=0), every.std(axis=0) + 1e-2
        moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.p.items()}
        step = 0
        for epoch in range(EPOCHS):
            order = rng.permutation(len(bags))
            for low in range(0, len(bags), 64):
                pick = order[low: low + 64]
                step += 1
                grads = self.gradients(np.concatenate([bags[i] for i in pick]),
                                       np.array([len(bags[i]) for i in pick]), label[pick], np.ones(len(pick)))
                for k, g in grads.items():
                    m, v = moments[k]
                    m += 0.1 * (g - m)
                    v += 0.01 * (g * g - v)
                    rate = 0.01 * 0.5 ** (epoch / 10)
                    self.p[k] -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-6)
                                  + rate * 1e-3 * self.p[k]).astype(np.float32)


def _encoded(docs: DataFrame) -> DataFrame:
    """(label, features, n_passages) of labelled documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                x, count = encode_passages(part.column("text"))
                ends = np.cumsum(count)
                yield pa.RecordBatch.from_arrays(
                    [part.column("order"), part.column("label"),
                     pa.array([x[b - n: b].tobytes() for b, n in zip(ends, count)], pa.binary())],
                    ["order", "label", "features"])

    return docs.mapInArrow(run, "order long, label int, features binary")


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
          label: str = "quality", sample_docs: int = SAMPLE_DOCS) -> AttentionNetwork | None:
    """Fit a network on up to `sample_docs` labelled documents, drawn by a hash of the
    key; none if there are none. Documents labelled neither 0 nor 1 are not used."""
    drawn = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
        F.max(F.col(label).cast("int")).alias("label"))
    drawn = drawn.withColumn("order", F.xxhash64(F.lit(SEED), "key")).orderBy("order", "key").limit(sample_docs)
    # at most `sample_docs` small rows
    known = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).join(
        F.broadcast(drawn), "key").select("order", "label", "text")
    rows = sorted(_encoded(known).collect(), key=lambda r: (r["order"], bytes(r["features"])))
    if not rows:
        return None
    bags = [np.frombuffer(r["features"], np.float32).reshape(-1, FEATURES) for r in rows]
    network = AttentionNetwork(FEATURES, SEED)
    network.fit(bags, np.array([r["label"] for r in rows], np.float32), SEED)
    return network


def score_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
                  label: str = "quality", score: str = "score", sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """All columns of `docs` and `score`, from 0 to 1: how likely the label is 1.

    A column of that name is replaced. Only the text is scored; null texts count as
    empty. Without any label every score is 0.5.
    """
    network = train(docs, labels, key, text, label, sample_docs)
    if network is None:
        return docs.withColumn(score, F.lit(0.5))
    shared = docs.sparkSession.sparkContext.broadcast(network)

    @F.arrow_udf("double")
    def judge(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in words.slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            out.append(shared.value.forward(*encode_passages(part.column("text")))[0])
        return pa.array(np.concatenate(out), pa.float64())

    return docs.withColumn(score, judge(F.col(text).cast("string")))


def held_out(key: str = "doc_id"):
    """Rows kept out of training: a quarter, by the CRC-32 of the key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out())
    return score_quality(docs, labels).select(
        "doc_id", held_out().alias("held_out"), "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))
