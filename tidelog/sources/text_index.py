"""Search for texts in stored lines without reading all of them.

Lines are stored in the order of small blocks of one file's lines. The index has one row
per block: a bitmap of the hashed three-character pieces in it. A text can only be in
blocks that have all its pieces; those are read, and every line is checked.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.sources.commits import Entry, current, new_folder, publish, read_parts

PIECE = 3
BLOCK_LINES = 1024
# Bits of Spark's bitmap functions.
BITS = 32768
LINES = "block long, path string, line_no long, value string"
INDEX = "block long, pieces binary"
# Groups of blocks that a search reads ranges of.
RANGE_BITS = 6


def _block() -> Column:
    """Number of a line's block; files are told apart by a hash, and blocks that share a
    number only share their bitmap."""
    return F.shiftleft(F.crc32(F.col("path").cast("binary")), 30) + F.floor(F.col("line_no") / BLOCK_LINES)


def _bit(piece: Column) -> Column:
    return F.pmod(F.xxhash64(piece), F.lit(BITS))


def add_lines(spark: SparkSession, root: str, lines: DataFrame) -> None:
    """Store and index lines (path, line_no, value); both come into force together."""
    stored, index = new_folder("lines"), new_folder("pieces")
    lines.select(_block().alias("block"), "path", "line_no", "value").repartitionByRange("block", "line_no").sortWithinPartitions(
        "block", "line_no").write.parquet(f"{root}/{stored}")
    last = F.greatest(F.char_length("value") - PIECE + 1, F.lit(1))
    pieces = read_parts(spark, root, [Entry("lines", "", stored)], LINES).select(
        "block", F.explode(F.transform(F.sequence(F.lit(1), last), lambda i: F.substring("value", i, PIECE))).alias("piece"))
    # bitmaps are made where the lines are read, so no piece is shuffled
    pieces.groupBy("block").agg(F.bitmap_construct_agg(_bit(F.col("piece"))).alias("pieces")).write.parquet(f"{root}/{index}")
    publish(spark, root, [Entry("lines", stored, stored), Entry("pieces", index, index)])


def _parts(spark: SparkSession, root: str, name: str) -> list[Entry]:
    return [e for e in current(spark, root).values() if e.name == name]


def candidate_blocks(spark: SparkSession, root: str, text: str) -> DataFrame:
    """Blocks that have all pieces of the text; all blocks for a text below three characters."""
    found = read_parts(spark, root, _parts(spark, root, "pieces"), INDEX)
    for piece in sorted({text[i: i + PIECE] for i in range(len(text) - PIECE + 1)}):
        bit = _bit(F.lit(piece))
        byte = F.conv(F.hex(F.substring("pieces", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
        found = found.where(F.getbit(byte, (bit % 8).cast("int")) == 1)
    return found.select("block")


def search_lines(spark: SparkSession, root: str, text: str) -> DataFrame:
    """All lines that hold `text`, character for character, with the place of its first
    occurrence: (search, path, line_no, position, value)."""
    group = F.shiftright("block", 62 - RANGE_BITS)
    ranges = candidate_blocks(spark, root, text).groupBy(group).agg(F.min("block"), F.max("block")).collect()  # at most 2**RANGE_BITS
    near = reduce(lambda a, b: a | b, [F.col("block").between(r[1], r[2]) for r in ranges], F.lit(False))
    lines = read_parts(spark, root, _parts(spark, root, "lines"), LINES).where(near)
    return lines.where(F.col("value").contains(F.lit(text))).select(
        F.lit(text).alias("search"), "path", "line_no", F.instr("value", text).alias("position"), "value")
