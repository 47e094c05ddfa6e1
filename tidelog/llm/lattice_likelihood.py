"""Document probabilities from subword lattices.

A word's probability is the sum over all ways to reach it: as a whole, as often as the
training documents hold it, and through every segmentation into pieces of an existing
vocabulary. The piece weights start from the vocabulary's own scores and are fitted to
the distinct training words, so that the pieces account for words not seen before:

    P(word) = (max(c - D, 0) + D * V * P(pieces)) / N

with c the word's count, V the distinct words, N all tokens and D the discount.

Documents are split into blocks of some megabytes. A block sends its distinct words,
not its tokens, to the tasks that count them, and gets their log probabilities back.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import words
from tidelog.llm.lattice import FALLBACK, Lattice, shared_vocabulary
from tidelog.session import checkpoint_table

BLOCK_BYTES = 16 << 20
DISCOUNT = 0.75
ROUNDS = 2
BATCH_WORDS = 50_000

_BLOCK_FIELDS = "block long, bucket int, hashes binary, counts binary, texts binary"


def _blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """Rows of two kinds. With a bucket: the block's distinct words whose hash is in the
    bucket. Without: a document, its words as numbers into the block's sorted hashes."""

    def rows(block: int, parts: list[pa.RecordBatch], found: list[words.Texts], hashes: list[np.ndarray]):
        known, at, number = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        train = np.concatenate([np.repeat(np.asarray(p.column("train")), f.n_words) for p, f in zip(parts, found)])
        counts = np.bincount(number[train], minlength=len(known)).astype(np.int64)
        offset = np.cumsum([0] + [len(x) for x in hashes])
        owner = np.searchsorted(offset, at, side="right") - 1
        texts = [b""] * len(known)
        for i, text in enumerate(found):
            mine = np.flatnonzero(owner == i)
            data, place = text.data.tobytes(), at[mine] - offset[i]
            for k, a, b in zip(mine.tolist(), text.start[place].tolist(), text.end[place].tolist()):
                texts[k] = data[a:b]
        bucket = (known >> np.uint64(32)).astype(np.int64) * buckets >> 32
        cuts = np.searchsorted(bucket, np.arange(buckets + 1))
        filled = np.flatnonzero(np.diff(cuts))
        spans = [slice(cuts[i], cuts[i + 1]) for i in filled]
        nulls = lambda kind: pa.nulls(len(filled), kind)
        yield pa.RecordBatch.from_arrays([
            pa.array([block] * len(filled), pa.int64()), pa.array(filled.astype(np.int32)),
            pa.array([known[s].tobytes() for s in spans], pa.binary()),
            pa.array([counts[s].tobytes() for s in spans], pa.binary()),
            pa.array([b" ".join(texts[s]) for s in spans], pa.binary()),
            nulls(kind), nulls(pa.bool_()), nulls(pa.binary())], names)
        for part, text, low in zip(parts, found, offset):
            first = (text.first + low).tolist()
            n = len(part)
            yield pa.RecordBatch.from_arrays([
                pa.array([block] * n, pa.int64()), pa.nulls(n, pa.int32()), *(pa.nulls(n, pa.binary()) for _ in range(3)),
                part.column("key"), part.column("train"),
                pa.array([_packed(number[a:b]) for a, b in zip(first[:-1], first[1:])], pa.binary())], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size = TaskContext.get().partitionId() << 32, 0
        parts, found, hashes = [], [], []
        for batch in batches:
            for part in words.slices(batch, "text"):
                text = words.Texts(part.column("text"))
                parts.append(part.drop_columns(["text"]))
                found.append(text)
                hashes.append(text.word_hashes())
                text.in_word = None
                size += len(text.data)
                if size >= BLOCK_BYTES:
                    yield from rows(block, parts, found, hashes)
                    block, size, parts, found, hashes = block + 1, 0, [], [], []
        if parts:
            yield from rows(block, parts, found, hashes)

    names = ["block", "bucket", "hashes", "counts", "texts", "key", "train", "numbers"]
    schema = docs.schema["key"].dataType
    kind = _arrow_type(schema)
    return docs.mapInArrow(run, f"{_BLOCK_FIELDS}, key {schema.simpleString()}, train boolean, numbers binary")


def _packed(numbers: np.ndarray) -> bytes:
    """Compressed numbers below 2**24, all low bytes first: they are most of what is stored."""
    return zlib.compress(numbers.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes(), 1)


def _unpacked(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(data), np.uint8).reshape(3, -1).astype(np.int32)
    return planes[0] | planes[1] << 8 | planes[2] << 16


def _arrow_type(kind) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)


def _by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one bucket at a time; batches come sorted by bucket."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and held[0]["bucket"] != row["bucket"]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _merged(rows: list[dict]) -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """Counts and texts of a bucket's distinct words; the number of each listed word."""
    hashes = np.concatenate([np.frombuffer(r["hashes"], np.uint64) for r in rows])
    known, at, number = np.unique(hashes, return_index=True, return_inverse=True)
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in rows])
    texts = [t for r in rows for t in r["texts"].split(b" ")]
    return (np.bincount(number, weights=counts, minlength=len(known)).astype(np.int64),
            [texts[i] for i in at.tolist()], number)


def _bucket_words(entries: DataFrame) -> DataFrame:
    """One row per bucket: its distinct words with their counts, and for every block
    which of them it lists. Fitting and scoring read this table and shuffle nothing."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _by_bucket(batches):
            counts, texts, number = _merged(rows)
            yield pa.RecordBatch.from_arrays([
                pa.array([rows[0]["bucket"]], pa.int32()), pa.array([counts.tobytes()], pa.binary()),
                pa.array([b" ".join(texts)], pa.binary()), pa.array([[r["block"] for r in rows]], pa.list_(pa.int64())),
                pa.array([[len(r["hashes"]) // 8 for r in rows]], pa.list_(pa.int64())),
                pa.array([number.astype(np.int32).tobytes()], pa.binary())],
                ["bucket", "counts", "texts", "blocks", "sizes", "numbers"])

    return entries.mapInArrow(run, "bucket int, counts binary, texts binary, blocks array<long>, sizes array<long>, numbers binary")


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, np.ndarray, list[bytes]]]:
    """Each bucket's row, the counts of its words and the words."""
    for batch in batches:
        for i in range(batch.num_rows):
            row = batch.slice(i, 1).to_pylist()[0]
            yield row, np.frombuffer(row["counts"], np.int64), row["texts"].split(b" ")


class PieceWeights:
    """Log weights of the pieces. A word takes an opening piece, then others until it
    stops; both choices are distributions, so that all words sum to one."""

    def __init__(self, opens: np.ndarray, count: np.ndarray, byte_count: float):
        first, n_words = count * opens, float((count * opens).sum())
        events = float(count.sum()) + byte_count
        with np.errstate(divide="ignore"):
            self.log_weight = np.maximum(np.where(opens, np.log(first / n_words), np.log(count / events)), -60.0)
        self.log_byte = float(np.log(byte_count / events / 256))
        self.log_stop = float(np.log(n_words / events))

    @classmethod
    def initial(cls, vocabulary) -> PieceWeights:
        return cls(vocabulary.opens, np.exp(vocabulary.log_weight), 1e-4)


def _expected_counts(entries: DataFrame, model_file: str, weights: PieceWeights | None) -> DataFrame:
    """How often each piece is expected in the distinct training words (piece, n). The
    fallback has number -1; -2 counts the words and -3 their occurrences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared_vocabulary(model_file)
        now = weights or PieceWeights.initial(vocabulary)
        total = np.zeros(vocabulary.size + 3)
        for _, counts, texts in _buckets(batches):
            seen = np.flatnonzero(counts)
            total[-2] += len(seen)
            total[-3] += counts.sum()
            for low in range(0, len(seen), BATCH_WORDS):
                lattice = Lattice(vocabulary, [texts[i] for i in seen[low: low + BATCH_WORDS].tolist()])
                score = lattice.scores(now.log_weight, now.log_byte)
                before, after = lattice.sums(score), lattice.sums(score, backward=True)
                share = np.exp(before[lattice.source] + score + after[lattice.target]
                               - after[lattice.first_node][lattice.word])
                used = np.where(lattice.piece == FALLBACK, vocabulary.size + 2, lattice.piece)
                share = np.where(lattice.piece == FALLBACK, share * lattice.bytes, share)
                total += np.bincount(used, weights=share, minlength=len(total))
        some = np.flatnonzero(total)
        number = np.where(some >= vocabulary.size, some - vocabulary.size - 3, some)
        yield pa.RecordBatch.from_arrays([pa.array(number), pa.array(total[some])], ["piece", "n"])

    return entries.mapInArrow(run, "piece long, n double").groupBy("piece").agg(F.sum("n").alias("n"))


def _word_scores(entries: DataFrame, model_file: str, weights: PieceWeights, n_words: float) -> DataFrame:
    """Back to each block: its words' training counts and log10 of P(word) * N."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared_vocabulary(model_file)
        for row, counts, texts in _buckets(batches):
            number = np.frombuffer(row["numbers"], np.int32)
            spelled = np.zeros(len(texts))
            for low in range(0, len(texts), BATCH_WORDS):
                lattice = Lattice(vocabulary, texts[low: low + BATCH_WORDS])
                total = lattice.sums(lattice.scores(weights.log_weight, weights.log_byte))
                spelled[low: low + BATCH_WORDS] = total[lattice.last_node] + weights.log_stop
            with np.errstate(divide="ignore"):
                score = np.logaddexp(np.log(np.maximum(counts - DISCOUNT, 0)),
                                     np.log(DISCOUNT * max(n_words, 1)) + spelled) / np.log(10)
            cuts = np.cumsum(row["sizes"])
            yield pa.RecordBatch.from_arrays([
                pa.array(row["blocks"], pa.int64()), pa.array([row["bucket"]] * len(row["blocks"]), pa.int32()),
                pa.array([x.astype(np.float32).tobytes() for x in np.split(counts[number], cuts[:-1])], pa.binary()),
                pa.array([x.astype(np.float32).tobytes() for x in np.split(score[number], cuts[:-1])], pa.binary())],
                ["block", "bucket", "counts", "scores"])

    return entries.mapInArrow(run, "block long, bucket int, counts binary, scores binary")


def _document_scores(rows: DataFrame, kind: str) -> DataFrame:
    """Add up the scores of each document's words; a block's words come before its documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, counts, scores, table = None, [], [], None
        for batch in batches:
            keep, out = [], []
            for i, row in enumerate(batch.drop_columns(["key", "train"]).to_pylist()):
                if row["block"] != block:
                    block, counts, scores, table = row["block"], [], [], None
                if row["numbers"] is None:
                    counts.append(np.frombuffer(row["counts"], np.float32))
                    scores.append(np.frombuffer(row["scores"], np.float32))
                    continue
                if table is None:
                    count = np.concatenate(counts).astype(float) if counts else np.zeros(0)
                    table = count > 0, np.log10(count + 0.1), np.concatenate(scores).astype(float) if scores else count
                number = _unpacked(row["numbers"])
                keep.append(i)
                out.append((len(number), int(table[0][number].sum()), table[1][number].sum(), table[2][number].sum()))
            picked = batch.take(pa.array(keep, pa.int64()))
            columns = zip(*out) if out else [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [picked.column("key"), picked.column("train"),
                 *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64(), pa.float64())))],
                ["key", "train", "n_words", "n_known", "base", "score"])

    return rows.mapInArrow(run, f"key {kind}, train boolean, n_words long, n_known long, base double, score double")


def document_likelihood(docs: DataFrame, train: Column, model_file: str, key: str = "doc_id",
                        text: str = "text", rounds: int = ROUNDS) -> DataFrame:
    """Score every document; the rows where `train` holds are learned from.

    Words are in lower case as far as A to Z go, and every document ends with an end
    token. Returns the key, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `base_score` (log10 probability under smoothed word counts) and
    `score` (under the lattice model), one row per input row. Null and empty texts have
    only the end token. Without training documents the pieces alone score. Other
    columns are not read.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    lower = F.translate(F.col(text).cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(train, F.lit(False)).alias("train"), lower.alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    table = checkpoint_table(_blocks(rows, buckets), spark, "word-blocks")
    entries = table.where("bucket is not null").select("block", "bucket", "hashes", "counts", "texts").repartition(
        buckets, "bucket").sortWithinPartitions("bucket")
    entries = checkpoint_table(_bucket_words(entries), spark, "bucket-words")

    vocabulary = shared_vocabulary(model_file)
    weights, n_words, n_seen = PieceWeights.initial(vocabulary), 0.0, 0.0
    for _ in range(rounds):
        found = {r["piece"]: r["n"] for r in _expected_counts(entries, model_file, weights).collect()}
        n_words, n_seen = found.pop(-2, 0.0), found.pop(-3, 0.0)
        if not n_words:
            break
        count = np.full(vocabulary.size, 1e-3)
        byte_count = found.pop(-1, 0.0) + 1.0
        for piece, n in found.items():
            count[piece] += n
        weights = PieceWeights(vocabulary.opens, count, byte_count)
    scores = _word_scores(entries, model_file, weights, n_words)

    texts = table.where("bucket is null").select("block", "bucket", "key", "train", "numbers")
    both = scores.unionByName(texts, allowMissingColumns=True).repartition(
        buckets, "block").sortWithinPartitions("block", F.col("bucket").asc_nulls_last())
    ends = table.where("bucket is null and train").count()
    tokens = n_seen + ends
    distinct = n_words + (ends > 0)
    base_all = float(np.log10(tokens + 0.1 * (distinct + 1)))
    base_end = float(np.log10(ends + 0.1)) - base_all
    # the end token is discounted like a word, but nothing spells it
    log_all = float(np.log10(max(tokens, 1.0)))
    score_end = float(np.log10(max(ends, 0.5))) - log_all
    return _document_scores(both, kind).select(
        F.col("key").alias(key), (~F.col("train")).alias("held_out"), (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + F.lit(int(ends > 0))).alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("base") - F.col("n_words") * base_all + base_end).alias("base_score"),
        (F.col("score") - F.col("n_words") * log_all + score_end).alias("score"))


def held_out(key: str = "doc_id") -> Column:
    """A tenth of the documents, by the CRC-32 of the key as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probability of every document, learned from nine tenths of them."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return document_likelihood(spark.read.parquet(f"{tables_dir}/documents.parquet"), ~held_out(), model)
