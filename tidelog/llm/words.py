"""Words of Arrow text columns as numpy arrays, with 64-bit hashes.

A word is a run of characters other than space and the ASCII controls tab to
carriage return. All of these are single bytes in UTF-8, so words are found on
the bytes. Hashes are random-table polynomial hashes modulo 2**64, passed through
a bit mixer: a sum over a range comes from two prefix sums, which makes the hash
of every word, line and window of words a vector operation.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
HASHED_BYTES = 1 << 18

_BYTE_STEP = 0x9E3779B97F4A7C15
_WORD_STEP = 0xD6E8FEB86659FD93


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BYTE_STEP))


_known_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def _powers(step: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """step**i and its inverse modulo 2**64, for i below size at least. One table for
    each step is kept, no larger than a slice needs."""
    known = _known_powers.get(step)
    if known and len(known[0]) >= size:
        return known
    out = []
    for base in (step, pow(step, -1, 1 << 64)):
        powers = np.full((1 << int(size).bit_length()) + 1, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    if size <= SLICE_BYTES + 1:
        _known_powers[step] = out[0], out[1]
    return out[0], out[1]


def range_sums(values: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of values[i] * step**i and the inverse powers of step."""
    power, inverse = _powers(step, len(values) + 1)
    total = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(values)], out=total[1:])
    return total, inverse


class ByteHashes:
    """Unmixed hashes of byte ranges."""

    def __init__(self, data: np.ndarray):
        self.total, self.inverse = range_sums(BYTE_VALUES[data], _BYTE_STEP)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.total[end] - self.total[start]) * self.inverse[start]


class Texts:
    """Bytes and words of some texts; a null text has no words."""

    def __init__(self, texts: pa.Array, lower: bool = False):
        array = texts.cast(pa.large_string()).fill_null("")
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, dtype=np.int64)[array.offset: array.offset + len(array) + 1]
        raw = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
        self.data = raw[bounds[0]: bounds[-1]]
        if lower:
            self.data = np.where((self.data >= 65) & (self.data <= 90), self.data + 32, self.data).astype(np.uint8)
        self.bounds = bounds - bounds[0]
        self.size = len(array)
        self.in_word = ~((self.data == 32) | ((self.data >= 9) & (self.data <= 13)))
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], self.in_word[:-1])) if len(self.data) else self.in_word
        self.start = np.flatnonzero(self.in_word & (~before | edge[:-1]))
        after = np.concatenate((self.in_word[1:], [False])) if len(self.data) else self.in_word
        self.end = np.flatnonzero(self.in_word & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, self.bounds)

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.first)

    def doc_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.size), self.n_words)

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """A 64-bit hash of the bytes from each start to each end."""
        return mix(ByteHashes(self.data).of(start, end))

    def word_hashes(self) -> np.ndarray:
        """Hashes of all words, made from `HASHED_BYTES` of text, or one word, at a time."""
        out = np.empty(len(self.start), dtype=np.uint64)
        low = 0
        while low < len(out):
            base = self.start[low]
            high = max(low + 1, int(np.searchsorted(self.end, base + HASHED_BYTES, side="right")))
            start, end = self.start[low:high] - base, self.end[low:high] - base
            out[low:high] = mix(ByteHashes(self.data[base: base + end[-1]]).of(start, end))
            low = high
        return out

    def joined(self, keep: np.ndarray | None = None) -> tuple[bytes, np.ndarray, np.ndarray]:
        """The (kept) words with a space after each; where each begins and ends."""
        start, end, flags = self.start, self.end, self.in_word
        if keep is not None:
            start, end = start[keep], end[keep]
            flags = np.zeros(len(self.data), dtype=bool)
            flags[ranges(start, end - start)] = True
        length = end - start
        place = np.cumsum(length + 1) - (length + 1)
        out = np.full(int(length.sum()) + len(length), 32, dtype=np.uint8)
        out[ranges(place, length)] = self.data[flags]
        return out.tobytes(), place, place + length

    def total_by_text(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        total = np.zeros(len(flags) + 1, dtype=np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


class SequenceHashes:
    """Hashes of ranges of a word-hash array."""

    def __init__(self, words: np.ndarray):
        self.total, self.inverse = range_sums(words, _WORD_STEP)

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Unmixed: the sum of word * step**(place - start)."""
        return (self.total[end] - self.total[start]) * self.inverse[start]

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix(self.raw(start, end))

    def without(self, start: np.ndarray, end: np.ndarray, gone: np.ndarray) -> np.ndarray:
        """Hashes of the ranges with the word at `gone` deleted."""
        power, _ = _powers(_WORD_STEP, len(self.inverse))
        return mix(self.raw(start, gone) + self.raw(gone + 1, end) * power[gone - start])


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """First word of every window of `size` words that stays in one text."""
    n = np.maximum(np.diff(first) - size + 1, 0)
    return ranges(first[:-1], n)


def ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start[i], start[i] + 1, ... for count[i] values, one after the other."""
    total = int(count.sum())
    ends = np.cumsum(count)
    return np.arange(total) + np.repeat(start - (ends - count), count)


def repeated(values: np.ndarray) -> np.ndarray:
    """Flags of the values that occur more than once."""
    if len(values) < 2:
        return np.zeros(len(values), dtype=bool)
    ordered = np.sort(values)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(values), dtype=bool)
    at = np.minimum(np.searchsorted(twice, values), len(twice) - 1)
    return twice[at] == values


def covered(start: np.ndarray, size: int, total: int) -> np.ndarray:
    """Flags of the places that a range of `size` from some start covers."""
    change = np.zeros(total + 1, dtype=np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + size, -1)
    return np.cumsum(change[:-1]) > 0


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about `limit` bytes of text, or one text."""
    lengths = np.asarray(pc.binary_length(batch.column(column)).fill_null(0), dtype=np.int64)
    total = np.cumsum(lengths)
    low = 0
    while low < len(lengths):
        base = total[low - 1] if low else 0
        high = max(low + 1, int(np.searchsorted(total, base + limit, side="right")))
        yield batch.slice(low, high - low)
        low = high


def blocks(batches: Iterator[pa.RecordBatch], column: str, limit: int) -> Iterator[list[pa.RecordBatch]]:
    """Slices of all batches of a task, gathered to about `limit` bytes of text."""
    held, size = [], 0
    for batch in batches:
        for part in slices(batch, column):
            held.append(part)
            size += part.column(column).nbytes
            if size >= limit:
                yield held
                held, size = [], 0
    if held:
        yield held
