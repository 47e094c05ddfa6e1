"""Prefix trie of conversations: which openings are shared, and what sharing saves.

A node is a distinct sequence of the first turns of some conversations. Each prefix has
a 128-bit digest. A count-min sketch of all digests is built first: it never counts too
low, so an estimate of one proves that a single conversation has the prefix. Nodes below
such a proof are returned where their turn lies. Only prefixes that may be shared are
shuffled and grouped exactly.

Figures of a whole subtree need no walk over levels. A conversation is written for its
own part by the smallest member of each node it passes, so every node from some depth on
belongs to one conversation alone, and a subtree's totals are sums over its members.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidelog.session import checkpoint_table

# Turns of one conversation that a task holds together; a longer one is split.
BLOCK_TURNS = 4096
# Cells in each of the sketch's two rows: eight per prefix, within these bounds. Beyond
# the upper one more prefixes are grouped exactly, and the result is the same.
CELLS = (1 << 16, 1 << 24)
SKETCH_BLOCK = 1 << 16
# Conversation ids joined into one text at most, before texts are hashed in order.
BLOCK_IDS = 1 << 16

WORD = r"[^\x20\x09-\x0D]+"
DIGEST = ["x1", "x2"]


def _blocks_before(rows: DataFrame, block: str, values: dict[str, str]) -> DataFrame:
    """What the earlier blocks of a conversation add up to, and its number of turns.
    Only conversations of several blocks are returned."""
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first(block))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("conv_id", block).agg(
        F.count("*").alias("_n"), *[F.expr(f"{f}({c})").alias(c) for c, f in values.items()])
    whole = Window.partitionBy("conv_id")
    return totals.select(
        F.col("conv_id").alias("_conv"), F.col(block).alias("_block"), F.count("*").over(whole).alias("_blocks"),
        F.sum("_n").over(whole).alias("_turns"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        *[F.coalesce(F.expr(f"{f}({c})").over(earlier), F.lit(0)).alias(f"_{c}") for c, f in values.items()],
    ).where("_blocks > 1").drop("_blocks")


def _with_blocks(rows: DataFrame, block: str, carried: DataFrame) -> DataFrame:
    same = (F.col("conv_id") == F.col("_conv")) & (F.col(block) == F.col("_block"))
    return rows.join(carried, same, "left").drop("_conv", "_block")


def prefixes(turns: DataFrame) -> DataFrame:
    """One row per turn: conv_id, depth, the digest of all turns up to it (x1, x2) and
    without it (p1, p2), words in this turn and up to it, turns of the conversation."""
    spark = turns.sparkSession
    digest = F.md5(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"))
    narrow = turns.select(
        "conv_id", "turn", F.conv(F.substring(digest, 1, 15), 16, 10).cast("long").alias("d1"),
        F.conv(F.substring(digest, 16, 15), 16, 10).cast("long").alias("d2"),
        F.regexp_count("text", F.lit(WORD)).cast("long").alias("words"))
    # turns without a number are cut by their digest, which is their order
    narrow = narrow.withColumn("part", F.when(F.col("turn").isNull(), F.shiftright("d1", 48) - (1 << 40))
                               .otherwise(F.floor(F.col("turn") / BLOCK_TURNS)))
    narrow = checkpoint_table(narrow, spark, "turn-digests")
    part = Window.partitionBy("conv_id", "part")
    order = part.orderBy(F.asc_nulls_first("turn"), "d1", "d2")
    placed = narrow.withColumns({"depth": F.row_number().over(order), "turns": F.count("*").over(part)})
    placed = _with_blocks(placed, "part", _blocks_before(narrow, "part", {})).select(
        "conv_id", (F.col("depth") + F.coalesce("_before", F.lit(0))).alias("depth"),
        F.coalesce("_turns", "turns").alias("turns"), "d1", "d2", "words")
    marked = placed.select(
        "conv_id", "depth", "turns", "words", F.xxhash64("depth", "d1", "d2").alias("h1"),
        F.xxhash64("d2", "depth", "d1", F.lit(1)).alias("h2"),
        F.floor((F.col("depth") - 1) / BLOCK_TURNS).alias("part"))
    marked = checkpoint_table(marked, spark, "turn-marks")
    running = part.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    summed = marked.withColumns({"r1": F.bit_xor("h1").over(running), "r2": F.bit_xor("h2").over(running),
                                 "total": F.sum("words").over(running)})
    carried = _blocks_before(marked.where(F.col("turns") > BLOCK_TURNS), "part",
                             {"h1": "bit_xor", "h2": "bit_xor", "words": "sum"})
    out = _with_blocks(summed, "part", carried)
    x1 = F.col("r1").bitwiseXOR(F.coalesce("_h1", F.lit(0)))
    x2 = F.col("r2").bitwiseXOR(F.coalesce("_h2", F.lit(0)))
    return out.select("conv_id", "depth", "turns", "words", x1.alias("x1"), x2.alias("x2"),
                      x1.bitwiseXOR(F.col("h1")).alias("p1"), x2.bitwiseXOR(F.col("h2")).alias("p2"),
                      (F.col("total") + F.coalesce("_words", F.lit(0))).alias("total"))


def _cells(x1: pa.Array, x2: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Where a digest counts in each row of the sketch."""
    rows = [np.asarray(x, dtype=np.int64).view(np.uint64) & np.uint64(width - 1) for x in (x1, x2)]
    return rows[0].astype(np.int64), rows[1].astype(np.int64) + width


def count_min(rows: DataFrame, width: int) -> np.ndarray:
    """Two rows of `width` counters of the digests, which stop at two. Tasks send only
    blocks that count something, and these are added up in other tasks."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros(2 * width, np.uint8)
        for batch in batches:
            for cells in _cells(batch.column("x1"), batch.column("x2"), width):
                cell, times = np.unique(cells, return_counts=True)
                table[cell] = np.minimum(table[cell] + np.minimum(times, 2), 2)
        blocks = table.reshape(-1, SKETCH_BLOCK)
        for number in np.flatnonzero(blocks.any(axis=1)):
            yield pa.RecordBatch.from_arrays([pa.array([number]), pa.array([blocks[number].tobytes()], pa.binary())],
                                             ["block", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, total = None, None
        for batch in batches:
            for number, counts in zip(batch.column("block").to_pylist(), batch.column("counts")):
                counts = np.frombuffer(counts.as_buffer(), np.uint8)
                if number != block and block is not None:
                    yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([total.tobytes()], pa.binary())],
                                                     ["block", "counts"])
                total = np.minimum(total + counts, 2) if number == block else counts
                block = number
        if block is not None:
            yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([total.tobytes()], pa.binary())],
                                             ["block", "counts"])

    kind = "block long, counts binary"
    parts = rows.select(*DIGEST).mapInArrow(count, kind)
    table = np.zeros((2 * width // SKETCH_BLOCK, SKETCH_BLOCK), np.uint8)
    # at most two bytes a cell: the whole sketch, whatever the number of rows
    for row in parts.repartition("block").sortWithinPartitions("block").mapInArrow(add, kind).toLocalIterator():
        table[row["block"]] = np.frombuffer(row["counts"], np.uint8)
    return table.reshape(-1)


def _screened(paths: DataFrame, width: int) -> DataFrame:
    """Flags of prefixes that one conversation alone is proven to have: `alone`, and
    `parent_alone` for the prefix without the last turn."""
    counts = paths.sparkSession.sparkContext.broadcast(count_min(paths, width))
    names = ["conv_id", "depth", "turns", "words", "total", *DIGEST]

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = counts.value
        for batch in batches:
            flags = []
            for pair in ("x1", "x2"), ("p1", "p2"):
                low, high = _cells(*[batch.column(c) for c in pair], width)
                flags.append(np.minimum(table[low], table[high]) == 1)
            flags[1] &= np.asarray(batch.column("depth")) > 1
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in names], *map(pa.array, flags)],
                                             [*names, "alone", "parent_alone"])

    kind = ", ".join(f"{n} long" for n in names) + ", alone boolean, parent_alone boolean"
    return paths.mapInArrow(screen, kind)


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of each digest. Ids are joined by
    ranges first; the texts of one digest then pass through one hash in order."""
    texts = ends.groupBy(*DIGEST, F.floor(F.col("conv_id") / BLOCK_IDS).alias("range")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state, done = None, None, []
        for batch in batches:
            for *found, ids in zip(*[batch.column(c).to_pylist() for c in (*DIGEST, "ids")]):
                if found == key:
                    state.update(b"," + ids.encode())
                    continue
                if key is not None:
                    done.append((*key, state.hexdigest()))
                key, state = found, hashlib.sha256(ids.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*DIGEST, "ends_sha256"])
                done = []
        if key is not None:
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (*key, state.hexdigest())], [*DIGEST, "ends_sha256"])

    ordered = texts.repartition(*DIGEST).sortWithinPartitions(*DIGEST, "range")
    return ordered.mapInArrow(run, "x1 long, x2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over `turns` (conv_id, turn, role, text).

    conv_id is the smallest member, parent_conv_id that of the parent (null at the root);
    n_convs counts members, n_children children, n_leaves childless nodes in the subtree;
    saved_tokens sums (n_convs - 1) * words of the last turn over the subtree, which is
    what a cache of shared openings saves; ends_sha256 hashes the ids of members that end
    at the node.

    Turns are ordered by number, those without one first; equal numbers by a digest of
    role and text, so that repeated rows are turns of their own in a fixed order. A null
    role or text counts as empty. Rows without conv_id belong to no conversation.
    `conversations` may name further ones (conv_id) that have no turn; they end at the
    root. Without any conversation there is no node. Other columns are not read.
    """
    spark = turns.sparkSession
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), F.col("turn").cast("long"),
        *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    paths = checkpoint_table(prefixes(turns), spark, "prefixes")
    size = paths.count()
    width = min(max(1 << (8 * size).bit_length(), CELLS[0]), CELLS[1])
    paths = checkpoint_table(_screened(paths, width), spark, "screened-prefixes")

    maybe = paths.where("not alone")
    groups = maybe.groupBy(*DIGEST).agg(
        F.count("*").alias("n_convs"), F.min("conv_id").alias("first"), F.max("turns").alias("longest")).where("n_convs > 1")
    groups = checkpoint_table(groups, spark, "shared-prefixes")
    # a prefix that many conversations share is a skewed key here; both sides come
    # from tables, so that adaptive execution can split it
    shared = checkpoint_table(maybe.drop("alone", "parent_alone").join(groups, DIGEST), spark, "members")
    later = F.col("conv_id") > F.col("first")
    owned = checkpoint_table(shared.groupBy("conv_id").agg(
        F.max(F.when(later, F.struct("depth", "total", "first"))).alias("_last"),
        F.max(((F.col("depth") == F.col("turns")) & (later | (F.col("longest") > F.col("depth")))).cast("int")).alias("inner"),
    ).select("conv_id", "inner", F.coalesce("_last.depth", F.lit(0)).alias("others"),  # depth down to which others come first
             F.coalesce("_last.total", F.lit(0)).alias("others_total"), F.col("_last.first").alias("fork")), spark, "own-parts")

    continues = F.col("turns") > F.col("depth")
    sums = shared.join(owned, "conv_id").groupBy(*DIGEST).agg(
        F.sum((continues & ((F.col("others") == F.col("depth")) | (F.col("conv_id") == F.col("first")))).cast("long")).alias("n_children"),
        F.sum(1 - F.col("inner")).alias("n_leaves"), F.first("n_convs").alias("n_convs"),
        (F.sum(F.when(F.col("conv_id") != F.col("first"), F.col("others_total")).otherwise(0))
         - (F.first("n_convs") - 1) * F.first(F.col("total") - F.col("words"))).alias("saved_tokens"))

    members = turns.select("conv_id", F.lit(1).alias("n"))
    if conversations is not None:
        members = members.unionByName(conversations.where("conv_id is not null").select(
            F.col("conv_id").cast("long"), F.lit(0).alias("n")))
    members = checkpoint_table(members.groupBy("conv_id").agg(F.max("n").alias("n")), spark, "conversations")
    zero = F.lit(0).cast("long")
    root = members.select("conv_id", F.lit(1).alias("n_convs"), F.col("n").alias("n_children"), F.col("n").alias("n_leaves"),
                          zero.alias("saved_tokens")).unionByName(owned.select(
        F.lit(None).cast("long").alias("conv_id"), F.lit(0).alias("n_convs"), (-(F.col("others") > 0).cast("int")).alias("n_children"),
        (-F.col("inner")).alias("n_leaves"), F.col("others_total").alias("saved_tokens"))).agg(
        F.min("conv_id").alias("conv_id"), *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    ).where("n_convs > 0")
    least = root.select("conv_id").first()
    least = least and least["conv_id"]

    ends = _hashed_ids(shared.where("depth = turns").select(*DIGEST, "conv_id").unionByName(
        members.where("n = 0").select(zero.alias("x1"), zero.alias("x2"), "conv_id")))
    ends = checkpoint_table(ends, spark, "ends")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    own_end = F.when(F.col("depth") == F.col("turns"), F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(nothing)

    tails = paths.where("alone and parent_alone").select(
        "conv_id", "depth", F.col("conv_id").alias("parent_conv_id"), F.lit(1).alias("n_convs"),
        continues.cast("long").alias("n_children"), F.lit(1).alias("n_leaves"), zero.alias("saved_tokens"), own_end.alias("ends_sha256"))
    # a node is written for its smallest member
    rest = paths.where("not (alone and parent_alone)").join(owned.drop("inner"), "conv_id", "left").where(
        F.col("depth") > F.coalesce("others", F.lit(0)))
    rest = rest.join(sums, DIGEST, "left").join(ends, DIGEST, "left")
    single = F.col("n_convs").isNull()
    inner = rest.select(
        "conv_id", "depth", F.when(F.col("depth") > F.coalesce("others", F.lit(0)) + 1, F.col("conv_id"))
        .otherwise(F.coalesce("fork", F.lit(least))).alias("parent_conv_id"),
        F.coalesce("n_convs", F.lit(1)).alias("n_convs"), F.coalesce("n_children", continues.cast("long")).alias("n_children"),
        F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"), F.coalesce("saved_tokens", zero).alias("saved_tokens"),
        F.when(single, own_end).otherwise(F.coalesce("ends_sha256", nothing)).alias("ends_sha256"))
    top = root.withColumns({"x1": zero, "x2": zero}).join(ends, DIGEST, "left").select(
        "conv_id", zero.alias("depth"), F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children",
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
    whole = [F.col(c).cast("long").alias(c) for c in (
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")]
    return tails.unionByName(inner).unionByName(top).select(*whole, "ends_sha256")
