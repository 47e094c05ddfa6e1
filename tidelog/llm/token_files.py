"""Token ids of a corpus as Arrow files of equal-length sequences.

The ids of all documents, in the order of their keys, fill sequences of `length` ids
one after the other. A file is an Arrow IPC file with two fixed-size-list columns,
`ids` and `mask`; in record batches of equal size, so that sequence i is found by
division and read as a view of the (memory-mapped) file, without copying. Only the
last sequence of a file can end early: its mask is false there. A second Arrow file
beside it, with the suffix `.docs`, lists the documents with their first id and length.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs, ipc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidelog.llm import words
from tidelog.session import checkpoint_table, new_run_dir

LENGTH = 1024
BATCH_SEQUENCES = 1024
END_ID = 0
CACHE_PIECES = 3_000_000
# Hashing takes some 50 bytes of memory for each byte of a slice.
SLICE_BYTES = 1 << 20

# White space beyond the six ASCII characters, as the tokenizer's split pattern knows it.
_WIDE_SPACE = re.compile(rb"[\x1c-\x1f]|\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80")


def file_system(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that all executors reach."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


class PieceEncoder:
    """Encodes texts by a tokenizer whose pieces never cross from a word to white space.

    Each distinct piece, white space with the word after it, is encoded by the tokenizer
    once and remembered by its hash, so the cost follows the distinct words. Texts with
    other white space than ASCII, or with a special token written out, are encoded whole.
    """

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.odd = re.compile(b"|".join([_WIDE_SPACE.pattern, *(re.escape(t.encode()) for t in special)]), _WIDE_SPACE.flags)
        self.dtype = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.forget()

    def forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.first = np.zeros(0, np.int64)
        self.count = np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def whole(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, hashes: np.ndarray, start: np.ndarray, end: np.ndarray, data: bytes) -> None:
        new, at = np.unique(hashes, return_index=True)
        fresh = ~np.isin(new, self.known, assume_unique=True)
        new, at = new[fresh], at[fresh]
        if not len(new):
            return
        encoded = self.whole([data[a:b].decode() for a, b in zip(start[at].tolist(), end[at].tolist())])
        count = np.fromiter(map(len, encoded), np.int64, len(encoded))
        flat = np.fromiter((i for x in encoded for i in x), self.dtype, int(count.sum()))
        place = np.searchsorted(self.known, new)
        self.first = np.insert(self.first, place, len(self.ids) + np.cumsum(count) - count)
        self.count = np.insert(self.count, place, count)
        self.ids = np.concatenate((self.ids, flat))
        self.known = np.insert(self.known, place, new)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids, each text followed by END_ID, and the number of ids of each text."""
        if len(self.known) > CACHE_PIECES:
            self.forget()
        found = words.Texts(texts)
        data = found.data.tobytes()
        # a piece runs from the end of the word before it; white space at the end is one
        text = found.doc_of_word()
        start = np.concatenate(([0], found.end[:-1])) if len(text) else found.end
        opens = np.ones(len(text), dtype=bool)
        opens[1:] = text[1:] != text[:-1]
        start = np.where(opens, found.bounds[text], start)
        last = found.bounds[:-1].copy()
        some = found.n_words > 0
        last[some] = found.end[found.first[1:][some] - 1]
        tail = np.flatnonzero(last < found.bounds[1:])
        start = np.concatenate((start, last[tail]))
        end = np.concatenate((found.end, found.bounds[1:][tail]))
        text = np.concatenate((text, tail))
        order = np.argsort(start, kind="stable")
        start, end, text = start[order], end[order], text[order]

        hashes = found.hashes(start, end)
        self._learn(hashes, start, end, data)
        at = np.searchsorted(self.known, hashes)
        count = self.count[at]
        ids = self.ids[words.ranges(self.first[at], count)]
        length = np.bincount(text, weights=count, minlength=found.size).astype(np.int64)
        if self.odd.search(data):
            parts = np.split(ids, np.cumsum(length)[:-1])
            for i in range(found.size):
                piece = data[found.bounds[i]: found.bounds[i + 1]]
                if self.odd.search(piece):
                    parts[i] = np.array(self.whole([piece.decode()])[0], self.dtype)
                    length[i] = len(parts[i])
            ids = np.concatenate(parts)
        return np.insert(ids, np.cumsum(length), END_ID), length + 1


_ENCODERS: dict[str, PieceEncoder] = {}


def shared_encoder(tokenizer_file: str) -> PieceEncoder:
    """One encoder per Python worker, so that later tasks know earlier pieces."""
    if tokenizer_file not in _ENCODERS:
        _ENCODERS[tokenizer_file] = PieceEncoder(tokenizer_file)
    return _ENCODERS[tokenizer_file]


class SequenceWriter:
    """Fills sequences of one file and writes them in batches of equal size."""

    def __init__(self, sink, dtype: np.dtype, length: int):
        self.length, self.size = length, length * BATCH_SEQUENCES
        self.held: list[np.ndarray] = []
        self.waiting = 0
        kind = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = ipc.new_file(sink, self.schema)

    def add(self, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.waiting += len(ids)
        if self.waiting >= self.size:
            ids = np.concatenate(self.held)
            whole = len(ids) - len(ids) % self.size
            for low in range(0, whole, self.size):
                self._write(ids[low: low + self.size])
            self.held, self.waiting = [ids[whole:]], len(ids) - whole

    def _write(self, ids: np.ndarray) -> None:
        pad = -len(ids) % self.length
        mask = np.concatenate((np.ones(len(ids), bool), np.zeros(pad, bool)))
        ids = np.concatenate((ids, np.zeros(pad, ids.dtype)))
        self.file.write_batch(pa.record_batch([
            pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)], schema=self.schema))

    def close(self) -> None:
        if self.waiting:
            self._write(np.concatenate(self.held))
        self.file.close()


class Sequences:
    """Random access to the sequences of one file."""

    def __init__(self, source):
        self.file = ipc.open_file(source)

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of sequence i as a view, and its mask."""
        batch = self.file.get_batch(i // BATCH_SEQUENCES)
        row = i % BATCH_SEQUENCES
        return batch.column(0)[row].values.to_numpy(), batch.column(1)[row].values.to_numpy(zero_copy_only=False)

    def runs(self) -> Iterator[np.ndarray]:
        """The ids of each record batch in order, without the padding."""
        for i in range(self.file.num_record_batches):
            batch = self.file.get_batch(i)
            yield batch.column(0).flatten().to_numpy()[: batch.column(1).flatten().true_count]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, key: str = "doc_id",
                      text: str = "text", length: int = LENGTH) -> DataFrame:
    """Encode all texts and write them to new files in `folder`.

    Returns one row per file: path, n_docs, n_tokens and `start`, the number of ids in
    the files before it. Every document ends with END_ID; null and empty texts have
    only that. Documents come in ascending key order, rows without a key first and
    repeated keys side by side. Each attempt of a task writes under a name of its own,
    and only files of successful attempts are listed. `folder` must be one that all
    executors reach. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file)
        system, base = file_system(folder)
        name = f"tokens-{uuid.uuid4().hex}.arrow"
        keys, counts, lowest = [], [], None
        writer = sink = None
        for batch in batches:
            for part in words.slices(batch, "text", SLICE_BYTES):
                if writer is None:
                    system.create_dir(base, recursive=True)
                    sink = system.open_output_stream(f"{base}/{name}")
                    writer, lowest = SequenceWriter(sink, encoder.dtype, length), part.column("key").slice(0, 1)
                ids, count = encoder.encode(part.column("text"))
                writer.add(ids)
                keys.append(part.column("key"))
                counts.append(count)
        if writer is None:
            return
        writer.close()
        sink.close()
        count = np.concatenate(counts)
        index = pa.table({"key": pa.chunked_array(keys), "start": np.cumsum(count) - count, "n_tokens": count})
        with system.open_output_stream(f"{base}/{name}.docs") as out, ipc.new_file(out, index.schema) as file:
            file.write_table(index)
        yield pa.RecordBatch.from_arrays(
            [pa.array([f"{folder}/{name}"]), lowest, pa.array([len(count)]), pa.array([int(count.sum())])],
            ["path", "lowest", "n_docs", "n_tokens"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    written = rows.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(
        run, f"path string, lowest {kind}, n_docs long, n_tokens long")
    files = checkpoint_table(written, docs.sparkSession, "token-files")
    # one row per file, so the window without a key stays small
    before = Window.orderBy(F.col("lowest").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return files.select("path", "n_docs", "n_tokens",
                        F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_documents(files: DataFrame, key: str, key_type: str) -> DataFrame:
    """Per document of the listed files: key, start, n_tokens and ids_crc32, the
    checksum of its ids as little-endian unsigned 32-bit integers."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, base in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist()):
                system, name = file_system(path)
                with system.open_input_file(f"{name}.docs") as source:
                    index = ipc.open_file(source).read_all().combine_chunks()
                count = index["n_tokens"].to_numpy()
                sums = np.zeros(len(count), dtype=np.int64)
                doc, left = 0, int(count[0])
                with system.open_input_file(name) as source:
                    for ids in Sequences(source).runs():
                        data, at = memoryview(ids.astype("<u4").tobytes()), 0
                        while at < len(ids):
                            take = min(left, len(ids) - at)
                            sums[doc] = zlib.crc32(data[4 * at: 4 * (at + take)], int(sums[doc]))
                            at, left = at + take, left - take
                            if not left and doc + 1 < len(count):
                                doc, left = doc + 1, int(count[doc + 1])
                for part in pa.table({"key": index["key"], "start": index["start"].to_numpy() + base,
                                      "n_tokens": count, "ids_crc32": sums}).to_batches(10_000):
                    yield part

    spread = files.repartition(F.col("path"))
    return spread.mapInArrow(run, f"key {key_type}, start long, n_tokens long, ids_crc32 long").withColumnRenamed(
        "key", key)


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place, length and checksum of every document's ids in new token files."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_token_files(docs, new_run_dir(spark, "tokens"), tokenizer)
    return read_documents(files, "doc_id", docs.schema["doc_id"].dataType.simpleString())
