"""Near-duplicate documents by SimHash fingerprints, searched in BK-trees.

Fingerprints within `radius` bits are linked and documents grouped by the links.
Two fingerprints that differ in at most three bits agree in one of four 16-bit
blocks, and within the other 48 bits in one of four 12-bit blocks. Each distinct
fingerprint is therefore filed under 16 keys of 28 bits, and all links lie within
the shard of some key. A shard is searched with a BK-tree in its own task, so no
tree of the whole corpus exists anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import words
from tidelog.llm.components import components
from tidelog.session import checkpoint_table

MAX_RADIUS = 3
HASH_SEED = 42


def fingerprints(texts: pa.Array, shingle: int) -> np.ndarray:
    """A 64-bit fingerprint per text: a bit is set if it is set in more than half
    of the hashes of the text's shingles. A text of fewer words is one shingle; a
    text without words has fingerprint 0."""
    found = words.Texts(texts, lower=True)
    data, start, end = found.joined()
    count = np.where(found.n_words > 0, np.maximum(found.n_words - shingle + 1, 1), 0)
    first = words.ranges(found.first[:-1], count)
    last = np.minimum(first + shingle - 1, np.repeat(found.first[1:] - 1, count))
    cut = map(data.__getitem__, map(slice, start[first].tolist(), end[last].tolist()))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, cut, repeat(HASH_SEED)), dtype=np.uint64, count=len(first))
    out = np.zeros(found.size, dtype=np.uint64)
    some = np.flatnonzero(count)
    if len(some):
        bits = np.unpackbits(hashes.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        starts = (np.cumsum(count) - count)[some]
        votes = np.add.reduceat(bits, starts, axis=0, dtype=np.int32)
        out[some] = np.packbits(2 * votes > count[some, None], axis=1).view(">u8").ravel()
    return out


def with_fingerprints(docs: DataFrame, key: str, text: str, shingle: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = fingerprints(part.column("text"), shingle).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column("key"), pa.array(found)], ["key", "fingerprint"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, f"key {rows.schema['key'].dataType.simpleString()}, fingerprint long")


class Tree:
    """A BK-tree that joins values within `radius` bits of each other.

    Children hang on edges labelled with their distance to the parent, and a search
    follows only the edges within the radius of its own distance. A subtree whose
    values are all joined with the searched value already is skipped: it cannot add
    anything. That keeps a shard full of near copies from comparing every pair.
    """

    def __init__(self, radius: int):
        self.radius = radius
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []
        self.parent: list[int] = []
        self.joined: list[bool] = []

    def root(self, node: int) -> int:
        parent = self.parent
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    def add(self, value: int) -> None:
        new = len(self.values)
        self.values.append(value)
        self.children.append({})
        self.parent.append(new)
        self.joined.append(True)
        if not new:
            return
        radius, group, open_nodes = self.radius, new, [0]
        while open_nodes:
            node = open_nodes.pop()
            top = self.root(node)
            if top == group and self.joined[node]:
                continue
            distance = (value ^ self.values[node]).bit_count()
            if distance <= radius and top != group:
                low, high = sorted((top, group))
                self.parent[high] = group = low
                if self.joined[node]:
                    continue
            for edge, child in self.children[node].items():
                if distance - radius <= edge <= distance + radius:
                    open_nodes.append(child)
        node = 0
        while True:
            self.joined[node] = self.joined[node] and self.root(node) == group
            distance = (value ^ self.values[node]).bit_count()
            child = self.children[node].get(distance)
            if child is None:
                self.children[node][distance] = new
                return
            node = child

    def links(self) -> Iterator[tuple[int, int]]:
        """Each value with the first value of its group, if that is another."""
        for node, value in enumerate(self.values):
            top = self.root(node)
            if top != node:
                yield value, self.values[top]


def _shard_keys(value: Column) -> Column:
    keys = []
    for block in range(4):
        turned = F.shiftrightunsigned(value, 16 * block).bitwiseOR(
            F.shiftleft(value, 64 - 16 * block) if block else F.lit(0))
        own = turned.bitwiseAND(F.lit(0xFFFF))
        for part in range(4):
            rest = F.shiftrightunsigned(turned, 16 + 12 * part).bitwiseAND(F.lit(0xFFF))
            keys.append(F.shiftleft(own, 12).bitwiseOR(rest) + F.lit((4 * block + part) << 28))
    return F.array(*keys)


def _links(rows: DataFrame, radius: int) -> DataFrame:
    """Links that join all values within the radius; rows: distinct values."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, tree = None, Tree(radius)

        def done(links: list[tuple[int, int]]) -> pa.RecordBatch:
            pairs = np.array(links, dtype=np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        mask = (1 << 64) - 1
        signed = lambda x: x - (1 << 64) if x >> 63 else x
        for batch in batches:
            keys = np.asarray(batch.column("shard"))
            values = np.asarray(batch.column("value"))
            cuts = np.concatenate(([0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]))
            out: list[tuple[int, int]] = []
            for low, high in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                if keys[low] != held:
                    out += tree.links()
                    held, tree = keys[low], Tree(radius)
                elif not tree.values:
                    tree = Tree(radius)
                for value in values[low:high].tolist():
                    tree.add(value & mask)
            yield done([(signed(a), signed(b)) for a, b in out])
        yield done([(signed(a), signed(b)) for a, b in tree.links()])

    filed = rows.select(F.explode(_shard_keys(F.col("value"))).alias("shard"), "value")
    return filed.repartition("shard").sortWithinPartitions("shard").mapInArrow(search, "a long, b long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked.

    Returns one row per input row: the key column, `fingerprint` (16 hexadecimal
    digits) and `component_id`, the smallest key that links reach. Null and empty
    texts and texts of white space have fingerprint 0 and are linked like others.
    A row without a key takes part, but never names a group; the component of rows
    that reach no key is null. Other columns are not read.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be from 0 to {MAX_RADIUS}")
    spark = docs.sparkSession
    marked = checkpoint_table(with_fingerprints(docs, key, text, shingle), spark, "fingerprints")
    values = marked.groupBy(F.col("fingerprint").alias("value")).agg(F.min("key").alias("low"))
    values = checkpoint_table(values, spark, "fingerprint-values")
    group = components(_links(values.select("value"), radius))
    linked = values.join(group, values["value"] == group["node"], "left").select(
        "value", "low", F.coalesce("component", "value").alias("component"))
    least = linked.groupBy("component").agg(F.min("low").alias("component_id"))
    named = linked.join(least, "component").select("value", "component_id")
    return marked.join(named, marked["fingerprint"] == named["value"]).select(
        F.col("key").alias(key),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: 3-word shingles, three bits."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
