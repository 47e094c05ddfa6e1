"""Stretches of a text that repeat the same words over and over.

A run is a maximal stretch with smallest period q (words q apart are equal) that is at
least `REPEATS` periods and `LEAST_WORDS` words long. Texts are compressed first: word
pairs that occur again are replaced by a new symbol, the most frequent ones first, until
no pair repeats, and what is left of each text is joined by a balanced tree. A run is
whole in some symbol whose two halves it crosses, so runs are looked for across the middle
of each symbol, once however often the symbol occurs, and then copied to all its places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm import words

LEAST_WORDS = 24
REPEATS = 3
# Words that two periods of a run across a middle are sure to share beside it: the longer
# side has half of the run, and all of it but one period is repeated.
SEED_WORDS = 4
# Compared places held at once.
CHUNK = 1 << 20


class Symbols:
    """Places (start, middle, end) of the compressed pairs, grouped by symbol. Only
    symbols long enough to hold a run are kept."""

    def __init__(self) -> None:
        self.found: list[np.ndarray] = []
        self.count = 0

    def add(self, number: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> None:
        long = end - start >= LEAST_WORDS
        if long.any():
            self.found.append(np.stack([number[long] + self.count, start[long], middle[long], end[long]]))
        self.count += int(number.max()) + 1

    def places(self) -> np.ndarray:
        """Rows of symbol, start, middle and end, ordered by symbol."""
        if not self.found:
            return np.zeros((4, 0), np.int64)
        every = np.concatenate(self.found, axis=1)
        return every[:, np.argsort(every[0], kind="stable")]


def compress(ids: np.ndarray, first: np.ndarray) -> Symbols:
    """Re-Pair on the word numbers of some texts; `first` has each text's first word.

    Every round replaces all pairs that occur more often than the pairs overlapping
    them, which is what replacing one pair after the other comes to.
    """
    symbols = Symbols()
    total = len(ids)
    place = np.arange(total)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    limit = first[1:][text]
    live = np.ones(total, dtype=bool)
    fresh = int(ids.max()) + 1 if total else 0
    while True:
        at = np.flatnonzero(live[:-1] & (text[1:] == text[:-1])) if len(ids) > 1 else np.zeros(0, np.int64)
        keys, inverse, counts = np.unique(ids[at] * fresh + ids[at + 1], return_inverse=True, return_counts=True)
        often = counts[inverse] > 1
        at, inverse = at[often], inverse[often]
        if not len(at):
            break
        # rank of the pair that begins at each place, 0 where none repeats
        rank = np.zeros(len(ids) + 1, np.int64)
        rank[at] = counts[inverse] * len(keys) + inverse + 1
        same = np.flatnonzero(rank[at] != rank[at - 1])  # overlapping equal pairs: every other one
        same = same if len(same) and same[0] == 0 else np.concatenate(([0], same))
        opened = np.repeat(at[same], np.diff(np.append(same, len(at))))
        chosen = ((at - opened) % 2 == 0) & (rank[at] >= rank[at - 1]) & (rank[at] >= rank[at + 1])
        pick, number = at[chosen], inverse[chosen]
        end = np.append(place, total)[pick + 2] if len(pick) else pick
        symbols.add(number, place[pick], place[pick + 1], np.minimum(end, limit[pick]))
        changed = np.zeros(len(ids) + 1, dtype=bool)
        changed[pick] = True
        ids[pick] = fresh + number
        fresh += len(keys)
        live = rank[:-1] > 0
        left = np.ones(len(ids), dtype=bool)
        left[pick + 1] = False
        ids, place, text, limit, live, changed = (x[left] for x in (ids, place, text, limit, live, changed[:-1]))
        live = live | changed
        live[:-1] |= changed[1:]
    # a balanced tree over what is left of each text; no symbol in it occurs twice
    while len(place) > 1:
        opened = np.searchsorted(text, text)
        joined = np.flatnonzero(((np.arange(len(place)) - opened) % 2 == 0)[:-1] & (text[1:] == text[:-1]))
        if not len(joined):
            break
        end = np.minimum(np.append(place, total)[joined + 2], limit[joined])
        symbols.add(np.arange(len(joined)), place[joined], place[joined + 1], end)
        left = np.ones(len(place), dtype=bool)
        left[joined + 1] = False
        place, text, limit = place[left], text[left], limit[left]
    return symbols


def _common(hashes: words.SequenceHashes, a: np.ndarray, b: np.ndarray, room: np.ndarray, step: int) -> np.ndarray:
    """How many words from a on (step 1), or before a (step -1), equal those at b."""
    low, high = np.zeros(len(a), np.int64), room.copy()
    while (open_ := low < high).any():
        middle = (low + high + 1) // 2
        x, y = (a, b) if step > 0 else (a - middle, b - middle)
        equal = hashes.raw(x, x + middle) == hashes.raw(y, y + middle)
        low = np.where(open_ & equal, middle, low)
        high = np.where(open_ & ~equal, middle - 1, high)
    return low


def _across_middles(nodes: np.ndarray, hashes: words.SequenceHashes, first: np.ndarray) -> np.ndarray:
    """Runs within each node that cross its middle: node row, start, end, period."""
    _, start, middle, end = nodes
    total = int(first[-1])
    # numbers of the seeds, by place; a seed does not leave its text
    at = words.window_starts(first, SEED_WORDS)
    _, seed = np.unique(hashes.of(at, at + SEED_WORDS), return_inverse=True)
    order = np.argsort(seed, kind="stable")
    places, keys = at[order], seed[order] * total + at[order]
    number = np.full(total + 1, -1, np.int64)
    number[at] = seed
    widest = (end - start) // REPEATS
    out = []
    for side in (1, -1):
        probe = middle if side > 0 else middle - SEED_WORDS
        row = np.flatnonzero((probe >= start) & (number[np.maximum(probe, 0)] >= 0))
        base = number[probe[row]] * total
        if side > 0:
            low = np.searchsorted(keys, base + probe[row], side="right")
            high = np.searchsorted(keys, base + np.minimum(probe[row] + widest[row], end[row] - SEED_WORDS), side="right")
        else:
            low = np.searchsorted(keys, base + np.maximum(start[row], probe[row] - widest[row]))
            high = np.searchsorted(keys, base + probe[row])
        many = np.maximum(high - low, 0)
        cut = np.searchsorted(np.cumsum(many), np.arange(0, int(many.sum()), CHUNK), side="right") if many.sum() else []
        for a, b in zip(cut, [*cut[1:], len(row)]):
            n, here = many[a:b], np.repeat(row[a:b], many[a:b])
            other, own = places[words.ranges(low[a:b], n)], probe[here]
            x, y = np.minimum(own, other), np.maximum(own, other)
            ahead = _common(hashes, x, y, end[here] - y, 1)
            behind = _common(hashes, x, y, x - start[here], -1)
            period, length = y - x, y + ahead - x + behind
            good = (length >= LEAST_WORDS) & (length >= REPEATS * period)
            out.append(np.stack([here, x - behind, y + ahead, period])[:, good])
    found = np.concatenate(out, axis=1) if out else np.zeros((4, 0), np.int64)
    # a multiple of a period gives the same stretch again
    found = found[:, np.lexsort((found[3], found[2], found[1], found[0]))]
    new = np.ones(found.shape[1], dtype=bool)
    new[1:] = (found[:3, 1:] != found[:3, :-1]).any(axis=0)
    return found[:, new]


def runs_of(found: words.Texts) -> np.ndarray:
    """Columns (start, end, period) of all runs, places counted over all texts, ordered
    by start and period."""
    nothing = np.zeros((3, 0), np.int64)
    if not len(found.start):
        return nothing
    values = found.word_hashes()
    symbols = compress(np.unique(values, return_inverse=True)[1], found.first).places()
    if not symbols.shape[1]:
        return nothing
    opened = np.flatnonzero(np.diff(symbols[0], prepend=-1))
    node, start, end, period = _across_middles(symbols[:, opened], words.SequenceHashes(values), found.first)
    times = np.diff(np.append(opened, symbols.shape[1]))[node]
    copies = words.ranges(opened[node], times)
    shift = symbols[1][copies] - np.repeat(symbols[1][opened[node]], times)
    start, end, period = (np.repeat(x, times) for x in (start, end, period))
    start, end = start + shift, end + shift
    # parts of a run share a period with the next part; other runs do not
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    if not len(start):
        return nothing
    group = np.cumsum(np.diff(period, prepend=period[0]) != 0) * (len(values) + 1)
    reach = np.maximum.accumulate(end + group)
    new = np.ones(len(start), dtype=bool)
    new[1:] = (start + group)[1:] + period[1:] > reach[:-1]
    at = np.flatnonzero(new)
    last = np.append(at[1:], len(start)) - 1
    runs = np.stack([start[at], (reach - group)[last], period[at]])
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _collapsed(found: words.Texts, runs: np.ndarray) -> pa.Array:
    """Each text's words without those that a run repeats, joined by one space."""
    change = np.zeros(len(found.start) + 1, np.int64)
    np.add.at(change, runs[0] + runs[2], 1)
    np.add.at(change, runs[1], -1)
    keep = np.cumsum(change[:-1]) == 0
    data, begin, end = found.joined(keep)
    kept = np.concatenate(([0], np.cumsum(keep)))[found.first]
    begin, end = np.append(begin, 0), np.append(end, 0)
    full = kept[1:] > kept[:-1]
    low = np.where(full, begin[kept[:-1]], 0)
    high = np.where(full, end[kept[1:] - 1], 0)
    return pa.array([data[a:b].decode() for a, b in zip(low, high)], pa.string())


def find_runs(docs: DataFrame, text: str = "text", runs: str = "runs", collapsed: str = "collapsed",
              n_words: str = "n_words") -> DataFrame:
    """All columns of `docs` and, per row: `runs`, an array of (start, length, period) in
    words counted from 0, ordered by start and period; `collapsed`, the words without
    repetition, joined by one space (of each run, its first period stays); `n_words`.

    Columns of those names are replaced. Null and empty texts have no words and no runs.
    Every row is judged by itself, so that repeated rows give repeated results.
    """
    made = {runs: "array<struct<start: bigint, length: bigint, period: bigint>>", collapsed: "string", n_words: "bigint"}
    kept = [c for c in docs.columns if c not in made]
    source = docs.select(*[F.col(f"`{c}`") for c in kept if c != text], F.col(text).cast("string").alias("_text"))
    held = [c for c in kept if c != text]
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, "_text"):
                found = words.Texts(part.column("_text"))
                start, end, period = every = runs_of(found)
                owner = np.searchsorted(found.first, start, side="right") - 1
                bounds = np.searchsorted(owner, np.arange(found.size + 1))
                items = pa.StructArray.from_arrays(
                    [pa.array(start - found.first[owner]), pa.array(end - start), pa.array(period)], fields=list(item))
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(c) for c in held], part.column("_text"),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), items), _collapsed(found, every),
                     pa.array(found.n_words)], [*held, "_text", *made])

    fields = ", ".join([*[f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema],
                        *[f"`{c}` {kind}" for c, kind in made.items()]])
    return source.mapInArrow(run, fields).select(
        *[F.col("_text").alias(text) if c == text else F.col(f"`{c}`") for c in kept], *made)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the one with most repetitions (ties: smallest start,
    then period), and digests of all runs and of the text without repetition."""
    longer = lambda best, r: F.when(
        best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best)
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    found = find_runs(docs.select("doc_id", "text")).withColumn("top", F.aggregate("runs", none, longer))
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
