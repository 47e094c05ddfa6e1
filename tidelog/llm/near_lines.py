"""Removal of lines that repeat an earlier line, exactly or with a few words edited.

Lines are sequences of words, and edits insert, delete or replace one word. One edit is
allowed, and one for every `WORDS_PER_EDIT` words of a longer line.

Two lines within one edit share a deletion variant: the same words remain when one word is
left out of either line, or of the longer one. Variants are hashed and joined. A single edit
changes only one of a line's `PARTS` parts, so only words in parts whose surroundings also
occur in another line are left out. The others cannot give a shared variant.

Lines within more edits share a long run of words. Of the windows of `SEED` words in every
such run, the one with the smallest hash is a seed of its line, so both lines have it. Each
line is compared with the earliest line that has the seed, its model. Where a line differs
from its model in more words than may be edited, every line near it shares one of these
differences, so the lines of a model are joined on their differences, never all with all.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from tidelog.llm import words
from tidelog.session import checkpoint_table, scratch_tables

MIN_WORDS = 5
WORDS_PER_EDIT = 20
SEED = 6
PARTS = 8
MARKS = 8
# Text of lines, and of their models, that is compared at a time.
SLICE_BYTES = 1 << 18

_HALVES = ["head", "tail", "short_head", "short_tail"]


def _lines(found: words.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, line number from 0, first word and end of every line with a word."""
    breaks = np.zeros(len(found.data) + 1, dtype=np.int64)
    np.cumsum(found.data == 10, out=breaks[1:])
    text = found.doc_of_word()
    line = breaks[found.start] - breaks[found.bounds[text]]
    new = np.ones(len(text), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (line[1:] != line[:-1])
    first = np.flatnonzero(new)
    return text[first], line[first], first, np.append(first[1:], len(text))


def _least_runs(size: np.ndarray) -> np.ndarray:
    """The words in a row that a line of each size shares with any line near it, at least."""
    least = np.full(len(size), np.iinfo(np.int64).max)
    for more in range(int(size.max(initial=0)) // (WORDS_PER_EDIT - 1) + 1):
        longer = size + more
        edits = longer // WORDS_PER_EDIT
        run = -(-(longer - edits) // (edits + 1))
        least = np.where(more <= edits, np.minimum(least, run), least)
    return least


def _seeds(hashes: words.SequenceHashes, n_words: int, first: np.ndarray, size: np.ndarray) -> pa.Array:
    """The seeds of every line that can be within two edits of another."""
    start = np.arange(max(0, n_words - SEED + 1))
    window = hashes.of(start, start + SEED)
    long = np.flatnonzero(size >= 2 * WORDS_PER_EDIT - 2)
    sizes, at = np.unique(size[long], return_inverse=True)
    length = _least_runs(sizes)[at]
    least_of = [window]  # of 1, 2, 4, ... windows in a row
    while 2 << len(least_of) - 1 <= length.max(initial=0) - SEED + 1:
        last, step = least_of[-1], 1 << len(least_of) - 1
        least_of.append(np.minimum(last[:-step], last[step:]))
    lines, seeds = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for run in np.unique(length).tolist():
        some = long[length == run]
        n_runs = size[some] - run + 1
        place = words.ranges(first[some], n_runs)
        power = (run - SEED + 1).bit_length() - 1
        least = np.minimum(least_of[power][place], least_of[power][place + run - SEED + 1 - (1 << power)])
        line = np.repeat(some, n_runs)
        new = np.ones(len(place), dtype=bool)
        new[1:] = (least[1:] != least[:-1]) | (line[1:] != line[:-1])
        lines.append(line[new])
        seeds.append(least[new])
    line, seed = np.concatenate(lines), np.concatenate(seeds)
    order = np.argsort(line, kind="stable")
    offsets = np.searchsorted(line[order], np.arange(len(size) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(seed[order].view(np.int64)))


def _line_table(docs: DataFrame, min_words: int) -> DataFrame:
    """One row per line with words: where it is, its hash, length, half hashes and seeds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = words.Texts(part.column("text"))
                text, line, first, end = _lines(found)
                hashes = words.SequenceHashes(found.word_hashes())
                size = end - first
                columns = [part.column(0).take(pa.array(text)), part.column(1).take(pa.array(text)),
                           pa.array(line), pa.array(hashes.of(first, end).view(np.int64)), pa.array(size)]
                for half, kept in ((size // 2, size >= min_words),
                                   ((size - 1) // 2, (size >= min_words) & (size % 2 == 0))):
                    salt = half.astype(np.uint64) * np.uint64(2)
                    head = words.mix(hashes.of(first, first + half) + salt)
                    tail = words.mix(hashes.of(end - half, end) + salt + np.uint64(1))
                    columns += [pa.array(x.view(np.int64), mask=~kept) for x in (head, tail)]
                columns.append(_seeds(hashes, len(found.start), first, size))
                yield pa.RecordBatch.from_arrays(columns, [*names, "line", "whole", "size", *_HALVES, "seeds"])

    names = ["key", "digest"]
    kind = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(run, f"key {kind}, digest long, line long, whole long, size long, "
                           + ", ".join(f"{x} long" for x in _HALVES) + ", seeds array<long>")


def _part(size: np.ndarray, part: np.ndarray, longer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where a part of a line begins and ends; `longer` is 1 where the line is seen as
    the longer of two, with the additional word in this part."""
    shorter = size - longer
    return part * shorter // PARTS, (part + 1) * shorter // PARTS + longer


def _candidate_table(docs: DataFrame) -> DataFrame:
    """For the wanted lines (line, place) of each document: place, hash, length, words, and
    a hash of what surrounds each part."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "text"):
                found = words.Texts(part.column("text"))
                text, line, first, end = _lines(found)
                lists = part.column("wanted")
                items = lists.flatten()
                wanted = np.asarray(items.field("line")) + (np.repeat(
                    np.arange(len(lists)), np.asarray(lists.value_lengths())) << 40)
                order = np.argsort(wanted)
                at = order[np.minimum(np.searchsorted(wanted, line + (text << 40), sorter=order), len(order) - 1)]
                picked = wanted[at] == line + (text << 40)
                place, first, end = np.asarray(items.field("place"))[at[picked]], first[picked], end[picked]
                hashes = words.SequenceHashes(found.word_hashes())
                size = end - first
                around = []
                for code in range(2 * PARTS):
                    low, high = _part(size, code % PARTS, code // PARTS)
                    salt = ((size - code // PARTS) * PARTS + code % PARTS).astype(np.uint64)
                    around.append(words.mix(words.mix(hashes.of(first, first + low) + salt)
                                            + hashes.of(first + high, end)))
                offsets = np.arange(len(size) + 1, dtype=np.int32) * (2 * PARTS)
                data = found.data.tobytes()
                spans = zip(found.start[first].tolist(), found.end[end - 1].tolist())
                yield pa.RecordBatch.from_arrays([
                    pa.array(place), pa.array(hashes.of(first, end).view(np.int64)), pa.array(size),
                    pa.array([data[a:b].decode("utf-8", "replace") for a, b in spans], pa.string()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(
                        np.stack(around, axis=1).reshape(-1).view(np.int64))),
                ], ["place", "whole", "size", "content", "around"])

    return docs.mapInArrow(run, "place long, whole long, size long, content string, around array<long>")


def _variant_table(lines: DataFrame) -> DataFrame:
    """Hashes of each line (place, content) with one word of its `parts` left out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "content"):
                found = words.Texts(part.column("content"))
                hashes = words.SequenceHashes(found.word_hashes())
                lists = part.column("parts")
                line = np.repeat(np.arange(len(lists)), np.asarray(lists.value_lengths()))
                code = np.asarray(lists.flatten()).astype(np.int64)
                low, high = _part(found.n_words[line], code % PARTS, code // PARTS)
                gone, line = words.ranges(low, high - low), np.repeat(line, high - low)
                first, end = found.first[line], found.first[line + 1]
                yield pa.RecordBatch.from_arrays([
                    part.column("place").take(pa.array(line)), pa.array(gone),
                    pa.array(hashes.without(first, end, first + gone).view(np.int64))], ["place", "gone", "variant"])

    return lines.mapInArrow(run, "place long, gone long, variant long")


def within_edits(x: list[bytes], y: list[bytes], most: int) -> bool:
    """Whether at most so many inserted, deleted or replaced words lead from x to y."""
    if abs(len(x) - len(y)) > most:
        return False
    # how far x is matched, by how many more words of y are used
    far: dict[int, int] = {}
    for edits in range(most + 1):
        now = {}
        for more in range(-edits, edits + 1):
            i = max(far.get(more, -1) + 1, far.get(more - 1, -1), far.get(more + 1, -1) + 1)
            i = min(i, len(x), len(y) - more)
            while i < len(x) and i + more < len(y) and x[i] == y[i + more]:
                i += 1
            if i == len(x) and i + more == len(y):
                return True
            now[more] = i
        far = now
    return False


@F.pandas_udf(BooleanType())
def near_enough(a, b):
    """Whether two lines differ in no more words than their length allows."""
    def near(x: str, y: str) -> bool:
        x, y = x.encode().split(), y.encode().split()
        return within_edits(x, y, max(1, max(len(x), len(y)) // WORDS_PER_EDIT))

    return pd.Series([near(x, y) for x, y in zip(a, b)], dtype=bool)


def _verified(pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """The later lines, by place, of the pairs (place, low) that are near enough."""
    earlier = candidates.select(F.col("place").alias("low"), F.col("whole").alias("other"),
                                F.col("size").alias("low_size"), F.col("content").alias("before"))
    # every edit changes the length by one word at most
    return pairs.join(candidates.select("place", "whole", "size", "content"), "place").join(earlier, "low").where(
        f"whole != other and abs(size - low_size) <= greatest(1, floor(greatest(size, low_size) / {WORDS_PER_EDIT}))"
    ).where(near_enough("content", "before")).select("place", "whole").distinct()


def _near_lines(candidates: DataFrame, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The distinct lines with an earlier line within one edit, and some within more.

    Groups of equal variants are reduced to their earliest line before anything is
    joined back, so a template with very many fillings yields one pair per line.
    """
    lines = candidates.select("whole", "place")
    around = candidates.select("place", F.posexplode("around").alias("part", "around"))
    common = around.groupBy("around").agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a < b")
    parts = around.join(common, "around", "left_semi").groupBy("place").agg(F.collect_set("part").alias("parts"))
    variants = write(_variant_table(candidates.select("place", "content").join(parts, "place")), "line-variants")
    # replaced: the same words are left when the same place is left out
    shared = variants.groupBy("variant", "gone").agg(
        F.min("place").alias("low"), F.max("place").alias("high")).where("low < high").select("variant", "gone", "low")
    replaced = variants.join(shared, ["variant", "gone"]).select("place", "low")
    # one word more or less: a variant of one line is the other line
    shorter = lines.select(F.col("whole").alias("variant"), F.col("place").alias("low"))
    inserted = variants.join(shorter, "variant").select("place", "low")
    longer = variants.join(lines.select(F.col("whole").alias("variant")), "variant", "left_semi").groupBy(
        "variant").agg(F.min("place").alias("low")).withColumnRenamed("variant", "whole")
    deleted = lines.join(longer, "whole").select("place", "low")
    pairs = replaced.union(inserted).union(deleted).where("low < place").distinct()
    return _verified(pairs, candidates)


def _marks(found: words.Texts, hashes: np.ndarray) -> np.ndarray:
    """`MARKS` numbers for each line, whose bits say which words it has an odd number of times.

    An edit takes one word away, adds one or both, so it changes two bits at most.
    """
    bits = 64 * MARKS
    place = found.doc_of_word() * bits + (hashes % np.uint64(bits)).astype(np.int64)
    odd = np.bincount(place, minlength=found.size * bits).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").view("<i8").reshape(-1, MARKS)


def marks(line: str) -> list[int]:
    """The marks of one line."""
    found = words.Texts(pa.array([line]))
    return _marks(found, found.word_hashes())[0].tolist()


def _lists(n_rows: int, *parts: tuple[np.ndarray, np.ndarray]) -> pa.Array:
    """Lists of the values of each row, from pairs of row numbers and values."""
    row, value = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(row, kind="stable")
    offsets = np.searchsorted(row[order], np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(value[order]))


def differences(lines: pa.Array, models: pa.Array) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Keys under which each line is found by lines near it, keys under which it looks for
    them, and its marks.

    Let a line have d words that its model lacks (or lack d words of it). A line within
    fewer than d edits shares at least one of these, and in any fixed order one of the
    first, as many as edits are allowed and one more. Long words are mostly rare, so they
    come first. Lines within d edits or more are looked for by their length.
    """
    own, other = words.Texts(lines), words.Texts(models)
    size, n = own.n_words, own.size
    most = np.maximum(1, size // (WORDS_PER_EDIT - 1))
    hashes = own.word_hashes()
    # equal words of a pair are side by side, those of the line first
    word = np.concatenate((hashes, other.word_hashes()))
    pair = np.concatenate((own.doc_of_word(), other.doc_of_word()))
    length = np.concatenate((own.end - own.start, other.end - other.start))
    both = word ^ words.mix(pair.astype(np.uint64) + np.uint64(1))
    order = np.argsort(both, kind="stable")
    begin = np.flatnonzero(np.diff(both[order], prepend=~both[order[:1]]))
    count = np.diff(np.append(begin, len(order)))
    side = (order >= len(hashes)).astype(np.int64)
    n_other = np.add.reduceat(side, begin) if len(begin) else count
    n_own, n_other = np.repeat(count - n_other, count), np.repeat(n_other, count)
    # the n-th additional copy of a word is a difference of its own
    copy = np.arange(len(order)) - np.repeat(begin, count) - side * n_own
    apart = np.flatnonzero(copy >= np.where(side == 0, n_other, n_own))
    at, side, copy = order[apart], side[apart], copy[apart]
    item = words.mix(word[at] + words.mix((2 * copy + side + 1).astype(np.uint64))).view(np.int64)
    pair, length = pair[at], length[at]
    group = 2 * pair + side
    order = np.lexsort((item, (group << 8) - np.minimum(length, 255)))
    item, group = item[order], group[order]
    n_apart = np.bincount(group, minlength=2 * n)
    first = np.arange(len(group)) - (np.cumsum(n_apart) - n_apart)[group] <= most[group // 2]
    item, group = item[first], group[first]
    # what a line has is seldom in other lines; what it lacks, most others may lack as well
    n_apart = n_apart.reshape(-1, 2)
    chosen = np.where((n_apart[:, 0] > most) | (n_apart[:, 0] >= n_apart[:, 1]), 0, 1)
    row = np.repeat(np.arange(n), 2 * most + 1)
    sizes = words.ranges(size - most, 2 * most + 1)
    limit = np.maximum(1, np.maximum(sizes, size[row]) // WORDS_PER_EDIT)
    near = (np.abs(sizes - size[row]) <= limit) & (limit >= n_apart[np.arange(n), chosen][row])
    sought = chosen[group // 2] == group % 2
    return (_lists(n, (np.arange(n), size), (group // 2, item)),
            _lists(n, (row[near], sizes[near]), (group[sought] // 2, item[sought])),
            _lists(n, (np.repeat(np.arange(n), MARKS), _marks(own, hashes).reshape(-1))))


def _difference_table(pairs: DataFrame) -> DataFrame:
    """The differences of each line (place, low, open, content) from its model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # many short lines may have a very long model
            for part in (p for x in words.slices(batch, "content", SLICE_BYTES) for p in words.slices(x, "model", SLICE_BYTES)):
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:3], *differences(part.column("content"), part.column("model"))],
                    ["place", "low", "open", "held", "sought", "marks"])

    return pairs.select("place", "low", "open", "content", "model").mapInArrow(
        run, "place long, low long, open boolean, held array<long>, sought array<long>, marks array<long>")


def _near_long_lines(candidates: DataFrame, seeds: DataFrame, near: DataFrame,
                     write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The distinct lines, besides those `near` one, with an earlier line that shares a seed
    and is near enough.

    Each line is compared with the earliest of its seeds first, which settles most copies
    of a template. What is left is compared with the earliest line that shares a difference
    from that one, which settles most copies of a second template in its group, and only
    then with all lines that share a difference.
    """
    seeded = seeds.join(candidates.select("whole", "place"), "whole").select("seed", "place")
    least = seeded.groupBy("seed").agg(F.min("place").alias("low"))
    members = write(seeded.join(least, "seed").where("low < place").select("place", "low").distinct(), "line-models")
    rest = members.join(near, "place", "left_anti")
    first = write(_verified(rest, candidates), "near-first-lines")
    rest = rest.join(first, "place", "left_anti").withColumn("open", F.lit(True))
    others = members.groupBy("low").agg(F.min("place").alias("a"), F.max("place").alias("b")).where("a < b")
    compared = members.join(rest.select("low").distinct().join(others, "low", "left_semi"), "low", "left_semi").join(
        rest, ["place", "low"], "left")
    text = candidates.select("place", "content")
    models = text.select(F.col("place").alias("low"), F.col("content").alias("model"))
    keys = write(_difference_table(compared.join(text, "place").join(models, "low")), "line-differences")
    size = F.get("held", F.lit(0))
    held = keys.select("low", F.col("place").alias("before"), size.alias("low_size"), F.col("marks").alias("low_marks"),
                       F.explode("held").alias("key"))
    sought = keys.where("open").select("low", "place", size.alias("size"), "marks", F.explode("sought").alias("key"))
    earliest = held.groupBy("low", "key").agg(F.min("before").alias("earliest"))
    pairs = sought.join(earliest, ["low", "key"]).where("earliest < place").select("place", F.col("earliest").alias("low"))
    second = write(_verified(pairs.distinct(), candidates), "near-second-lines")
    sought = sought.join(second, "place", "left_anti")
    # Pairs that cannot be near enough, by their lengths and marks, are not made. Of the edits, as
    # many as the lengths differ by only add or only take away a word, which changes one mark.
    most = F.greatest(F.lit(1), F.floor(F.greatest("size", "low_size") / WORDS_PER_EDIT))
    longer = F.abs(F.col("size") - F.col("low_size"))
    changed = sum(F.bit_count(F.get("marks", F.lit(i)).bitwiseXOR(F.get("low_marks", F.lit(i)))) for i in range(MARKS))
    pairs = sought.join(held, ["low", "key"]).where(
        (F.col("before") < F.col("place")) & (longer <= most) & (changed <= 2 * most - longer)
    ).select("place", F.col("before").alias("low"))
    return first.union(second).union(_verified(pairs.distinct(), candidates))


def _all_near_lines(docs: DataFrame, distinct: DataFrame, scratch: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The distinct lines that are near an earlier one."""
    halves = distinct.select("whole", F.explode(F.array(*_HALVES)).alias("half")).where("half is not null")
    shared = halves.groupBy("half").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a < b")
    seeds = distinct.select("whole", F.explode("seeds").alias("seed"))
    common = seeds.groupBy("seed").agg(F.min("whole").alias("a"), F.max("whole").alias("b")).where("a < b")
    seeds = scratch(seeds.join(common, "seed", "left_semi").distinct(), "shared-seeds")
    paired = halves.join(shared, "half", "left_semi").select("whole").union(seeds.select("whole")).distinct()
    # numbers in the order of the lines: cheaper to compare and aggregate than where they are
    numbered = distinct.join(paired, "whole", "left_semi").select("first.*").orderBy("key", "digest", "line").withColumn(
        "place", F.monotonically_increasing_id())
    wanted = numbered.groupBy("key", "digest").agg(F.collect_list(F.struct("line", "place")).alias("wanted"))
    candidates = scratch(_candidate_table(docs.join(wanted, ["key", "digest"])), "line-candidates")
    with scratch_tables(docs.sparkSession) as brief:
        near = scratch(_near_lines(candidates, brief), "near-lines")
    return near.union(_near_long_lines(candidates, seeds, near, scratch)).select("whole")


def _repeated_lines(docs: DataFrame, min_words: int, write: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Numbers of the lines that repeat an earlier line, per document that has any."""
    lines = write(_line_table(docs, min_words), "lines")
    place = F.struct("key", "digest", "line")
    distinct = write(lines.groupBy("whole").agg(
        F.min(place).alias("first"), F.max(place).alias("last"), *[F.max(x).alias(x) for x in _HALVES],
        F.first("seeds").alias("seeds")), "distinct-lines")

    # what this takes is removed before the lines are looked up again
    with scratch_tables(docs.sparkSession) as brief:
        near = write(_all_near_lines(docs, distinct, brief), "all-near-lines").withColumn("near", F.lit(True))

    marks = distinct.select("whole", "first", "last").join(near, "whole", "left").where("near or first < last")
    return lines.select("whole", place.alias("place")).join(marks, "whole").where("near or place != first").groupBy(
        F.col("place.key").alias("gone_key"), F.col("place.digest").alias("gone_digest")).agg(
        F.collect_set("place.line").alias("gone"))


def drop_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text",
                        min_words: int = MIN_WORDS, removed: str = "n_removed") -> DataFrame:
    """Remove each line that repeats an earlier one, comparing with all documents.

    Earlier means a smaller key, then a smaller line number. Lines are split at line
    feeds and compared as sequences of words. A line goes if an earlier line has the
    same words, or, where both have at least `min_words` words, the same but for one
    edit, or for one in `WORDS_PER_EDIT` words of the longer line. Lines are judged on the input, not on what is left of it. Lines without
    words stay. Returns all columns of `docs`, with `text` shortened, and the number
    of removed lines as `removed` (an input column of that name is replaced). Null
    texts stay null. Rows without a key, and rows equal in key and text, are not
    compared with each other: the first stay as they are, the second lose the same
    lines.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("digest"),
                       F.col(text).cast("string").alias("text"))
    known = rows.where(F.col("key").isNotNull())
    with scratch_tables(spark) as write:
        gone = checkpoint_table(_repeated_lines(known, min_words, write), spark, "repeated-lines")

    source = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    joined = source.join(gone, (source["row"][key] == gone["gone_key"])
                         & (F.xxhash64(source["row"][text]) == gone["gone_digest"]), "left")
    kept = F.array_join(F.filter(F.split(joined["row"][text], "\n", -1),
                                 lambda _, i: ~F.array_contains(joined["gone"], i.cast("long"))), "\n")
    columns = [F.when(F.col("gone").isNull(), F.col("row")[c]).otherwise(kept).alias(c) if c == text
               else F.col("row")[c].alias(c) for c in docs.columns if c.lower() != removed.lower()]
    return joined.select(*columns, F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias(removed))


def line_deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of any document."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(docs)
