"""Distinct random segmentations of texts into subword pieces, without replacement.

Pieces spell the whole text, white space included, so that decoding gives it back. A text
is handled as words, each with the spaces before it. No piece reaches from one word into
the next, and line breaks and tabs that no piece holds are words of their own.

Every segmentation of a text has a probability: its words are independent, and each
word's lattice of pieces gives its own. Perturbing all log probabilities with Gumbel
noise and taking the k largest draws k distinct segmentations without replacement. The
noise is drawn top down: a set of segmentations that share a beginning is given the
noise of its best member, and a search always opens the best set next. The member that
carries a set's noise is an ordinary random draw; the other ways to go on at each of its
steps become new sets with lower noise.

Noise is kept as the logarithm of exp(-value), so that the best is the smallest. Before
the logarithm, the noise of a set of mass m, below that of its parent, is the parent's
plus an exponential draw over m. Masses are logarithms too, however unlikely a set is.
"""

from __future__ import annotations

import heapq
import math
import os
import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import words
from tidelog.llm.lattice import FALLBACK, MARK, Lattice, Vocabulary, shared_vocabulary

SAMPLES = 2
SEED = 5
# Text and lattices that a task holds at once.
BLOCK_BYTES = 1 << 20
BATCH_WORDS = 10_000
COMMON_WORDS = 20_000

# A mark that a text itself holds is no space: it is hidden from the pieces behind a first
# byte that UTF-8 does not use, and spelled in bytes.
_HIDDEN = b"\xff" + MARK[1:]


class SpacedTexts(words.Texts):
    """Texts opened by a space, as the model reads them, cut into words with their spaces."""

    def __init__(self, texts: pa.Array, vocabulary: Vocabulary):
        texts = texts.cast(pa.large_string()).fill_null("")
        spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
        super().__init__(pc.if_else(pc.equal(texts, ""), texts, spaced))
        begin = np.zeros(len(self.data) + 1, dtype=bool)
        begin[self.bounds] = True
        begin = begin[:-1]
        space, alone = self.data == 32, vocabulary.alone[self.data]
        begin[1:] |= space[1:] & ~space[:-1] | (alone[1:] != alone[:-1])
        self.start = np.flatnonzero(begin)
        self.end = np.append(self.start[1:], len(self.data))[: len(self.start)]
        self.first = np.searchsorted(self.start, self.bounds)


class Choices:
    """The arcs of many words with the chance to take each.

    The arcs of node i are those from start[i] to start[i + 1], the likeliest first;
    `upto` sums their chances, and ends above 1. `chance` is the natural logarithm, and
    `others` that of the chance to take another arc."""

    def __init__(self, start, upto, target, piece, char, chance, others, first, last):
        self.start, self.upto, self.target, self.piece, self.char = start, upto, target, piece, char
        self.chance, self.others, self.first, self.last = chance, others, first, last

    @classmethod
    def of(cls, vocabulary: Vocabulary, texts: list[bytes]) -> Choices:
        lattice = Lattice(vocabulary, [x.replace(MARK, _HIDDEN).replace(b" ", MARK) for x in texts], mark=b"")
        score = lattice.scores(vocabulary.log_weight, vocabulary.log_byte)
        total = lattice.sums(score, backward=True)
        chance = score + total[lattice.target] - total[lattice.source]
        share = np.exp(chance)
        order = np.argsort(lattice.source + (1 - np.minimum(share, 1)) * 0.5)
        source, share = lattice.source[order], share[order]
        start = np.searchsorted(source, np.arange(len(total) + 1))
        summed = np.cumsum(share)
        upto = (summed - np.repeat(np.concatenate(([0.0], summed))[start[:-1]], np.diff(start))).astype(np.float32)
        upto[np.flatnonzero(np.diff(source, append=-1))] = 2.0
        ahead = chance[order]
        # beside the likeliest arc the rest can be tiny, so its arcs are summed by themselves
        top = np.flatnonzero(np.diff(source, prepend=-1))
        with np.errstate(divide="ignore"):
            others = np.log1p(-np.minimum(share, 1))
            share[top] = 0
            others[top] = np.log(np.add.reduceat(share, top)) if len(top) else 0
        piece = lattice.piece[order]
        # the bytes of a character without a piece, four at most, as one number
        char = np.zeros(len(piece), dtype=np.uint32)
        bare = np.flatnonzero(piece == FALLBACK)
        at, size = lattice.char_at[lattice.char[order[bare]]], lattice.bytes[order[bare]]
        for i in range(4):
            more = i < size
            char[bare[more]] |= lattice.data[at[more] + i].astype(np.uint32) << np.uint32(8 * i)
        char[char == int.from_bytes(_HIDDEN, "little")] = int.from_bytes(MARK, "little")
        return cls(start.astype(np.int32), upto, lattice.target[order].astype(np.int32), piece, char,
                   ahead.astype(np.float32), others.astype(np.float32), lattice.first_node.astype(np.int32), lattice.last_node.astype(np.int32))

    @classmethod
    def joined(cls, parts: list[Choices]) -> Choices:
        nodes = arcs = 0
        out = []
        for p in parts:
            out.append((p.start[:-1] + np.int32(arcs), p.upto, p.target + np.int32(nodes), p.piece, p.char, p.chance, p.others,
                        p.first + np.int32(nodes), p.last + np.int32(nodes)))
            nodes, arcs = nodes + len(p.start) - 1, arcs + len(p.piece)
        start, *rest = map(np.concatenate, zip(*out))
        return cls(np.append(start, np.int32(arcs)), *rest)

    def subset(self, word: np.ndarray) -> Choices:
        """Only the given words, renumbered."""
        low, count = self.start[self.first[word]], self.start[self.last[word]] - self.start[self.first[word]]
        size = self.last[word] - self.first[word] + 1
        arc = words.ranges(low, count)
        node = words.ranges(self.first[word], size)
        first = (np.cumsum(size) - size).astype(np.int32)
        start = self.start[node] + np.repeat(np.cumsum(count) - count - low, size)
        target = self.target[arc] + np.repeat(first - self.first[word], count)
        return Choices(np.append(start, len(arc)).astype(np.int32), self.upto[arc], target.astype(np.int32),
                       self.piece[arc], self.char[arc], self.chance[arc], self.others[arc], first, (first + size - 1).astype(np.int32))


def _uniform(seed: np.ndarray, salt: int) -> np.ndarray:
    """Random numbers in [0, 1) of 32 bits, fixed by seed and salt."""
    return (words.mix(seed + np.uint64(salt * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(32)) * 2.0 ** -32


class Paths:
    """One independent random path for every word: all arcs, where each word's arcs
    begin, and an exponential draw for every arc."""

    def __init__(self, choices: Choices, word: np.ndarray, seed: np.ndarray):
        node, last = choices.first[word], choices.last[word]
        running = np.arange(len(word))
        steps, count, step = [], np.zeros(len(word), dtype=np.int64), 0
        while len(running):
            arc = choices.start[node]
            chosen = _uniform(seed[running], step)
            late = np.flatnonzero(chosen >= choices.upto[arc])
            while len(late):
                arc[late] += 1
                late = late[chosen[late] >= choices.upto[arc[late]]]
            steps.append((running, arc))
            node = choices.target[arc]
            more = node != last[running]
            count[running[~more]] = step + 1
            running, node = running[more], node[more]
            step += 1
        self.first = np.concatenate(([0], np.cumsum(count)))
        self.arcs = np.empty(int(self.first[-1]), dtype=np.int32)
        for step, (at, arc) in enumerate(steps):
            self.arcs[self.first[at] + step] = arc
        self.noise = -np.log1p(-_uniform(np.repeat(seed, count) + words.ranges(np.zeros(len(count), np.int64), count).astype(
            np.uint64), 1 << 20))

    def part(self, low: int, high: int) -> Path:
        """The path through the words from low to high."""
        a, b = self.first[low], self.first[high]
        return Path(self.arcs[a:b], self.first[low: high + 1] - a, self.noise[a:b])


class Path:
    """A segmentation: its arcs, where those of each word begin, and its noise."""

    def __init__(self, arcs: np.ndarray, first: np.ndarray, noise: np.ndarray):
        self.arcs, self.first, self.noise = arcs, first, noise


class _Search:
    """The search over the segmentations of one text. An open set holds what leaves a
    path at one of its steps: its noise, the path, the step, the arcs already taken
    there and the log mass of the shared beginning."""

    def __init__(self, choices: Choices, seed: int, samples: int):
        self.choices, self.samples, self.random, self.pushed = choices, samples, random.Random(seed), 0
        self.open: list[tuple[float, int, Path, int, tuple[int, ...], float]] = []

    def push(self, noise: float, path: Path, at: int, taken: tuple[int, ...], before: float) -> None:
        """Open the sets that leave the path at step `at` or later."""
        chance = self.choices.chance[path.arcs[at:]].astype(float)
        mass = before + np.cumsum(chance) - chance
        rest = self.choices.others[path.arcs[at:]].astype(float)
        if taken and len(rest):
            rest[0] = _log_total(self.choices.chance[self.left(int(self.choices.start.searchsorted(np.int32(taken[0]), "right")) - 1, taken)])
        some = np.flatnonzero(rest > -np.inf)
        later = np.logaddexp(noise, np.log(path.noise[at:][some]) - mass[some] - rest[some])
        few = np.argpartition(later, self.samples)[: self.samples] if len(later) > self.samples else np.arange(len(later))
        for i in few.tolist():
            step = int(some[i])
            used = taken if taken and not step else (int(path.arcs[at + step]),)
            self.pushed += 1
            heapq.heappush(self.open, (float(later[i]), self.pushed, path, at + step, used, float(mass[step])))

    def left(self, node: int, taken: tuple[int, ...]) -> list[int]:
        """The arcs of a node that are not taken."""
        return [a for a in range(self.choices.start[node], self.choices.start[node + 1]) if a not in taken]

    def turn(self, node: int, taken: tuple[int, ...], last_node: int) -> list[int]:
        """Another arc than `taken` at the node, and a random way on to the word's end."""
        choices, out = self.choices, []
        while node != last_node:
            arcs = self.left(node, taken)
            chance = choices.chance[arcs].astype(float)
            out += self.random.choices(arcs, np.exp(chance - chance.max()).tolist())
            node, taken = int(choices.target[out[-1]]), ()
        return out


def sample_text(choices: Choices, fresh: list[Path], word: np.ndarray, seed: int) -> list[tuple[np.ndarray, float, float]]:
    """Distinct segmentations of one text in the order found: arcs, log probability and
    inclusion score.

    `fresh` has one independent random path per sample, `word` the number of each word's
    lattice. The score is the log of the chance that the segmentation is among the
    samples, given the noise of the best one left out."""
    if not len(word):
        return [(np.zeros(0, np.int32), 0.0, 0.0)]
    search = _Search(choices, seed, len(fresh))
    search.push(math.log(search.random.expovariate(1.0)), fresh[0], 0, (), 0.0)
    paths = fresh[:1]
    for other in fresh[1:]:
        if not search.open:
            break
        noise, _, path, at, taken, before = heapq.heappop(search.open)
        # words before the turn come from the path that is left, later ones are new
        i = int(np.searchsorted(path.first, at, side="right")) - 1
        node = choices.first[word[i]] if at == path.first[i] else choices.target[path.arcs[at - 1]]
        turned = search.turn(int(node), taken, int(choices.last[word[i]]))
        end = other.first[i + 1]
        arcs = np.concatenate((path.arcs[:at], np.array(turned, np.int32), other.arcs[end:]))
        new = Path(arcs, np.concatenate((path.first[: i + 1], other.first[i + 1:] - end + at + len(turned))),
                   np.concatenate((np.zeros(at), [search.random.expovariate(1.0) for _ in turned], other.noise[end:])))
        search.push(noise, new, at, (*taken, turned[0]), before)
        paths.append(new)
    limit = search.open[0][0] if search.open else np.inf
    mass = [float(choices.chance[p.arcs].sum(dtype=float)) for p in paths]
    return [(p.arcs, m, _log_inclusion(m, limit)) for p, m in zip(paths, mass)]


def _log_total(chance: np.ndarray) -> float:
    """The log of summed chances; of none, minus infinity."""
    return float(np.logaddexp.reduce(chance.astype(float))) if len(chance) else -np.inf


def _log_inclusion(log_prob: float, limit: float) -> float:
    """log(1 - exp(-p * exp(limit))), also where p is too small for a float."""
    log_rate = log_prob + limit
    return log_rate if log_rate < -20 else math.log(-math.expm1(-math.exp(min(log_rate, 50.0))))


class Sampler:
    """Samples texts, remembering the lattices of common words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.known = np.zeros(0, np.uint64)
        self.common: Choices | None = None

    def choices(self, found: list[words.Texts]) -> tuple[Choices, list[np.ndarray]]:
        """Lattices of all words of some texts, and the number of every word's lattice."""
        hashes = [f.word_hashes() for f in found]
        every, at, number, count = np.unique(
            np.concatenate(hashes), return_index=True, return_inverse=True, return_counts=True)
        order = np.argsort(self.known)
        place = np.searchsorted(self.known, every, sorter=order)
        place = order[np.minimum(place, len(order) - 1)] if len(order) else np.zeros(len(every), np.int64)
        old = self.known[place] == every if len(order) else np.zeros(len(every), bool)
        new = np.flatnonzero(~old)
        offset = np.cumsum([0] + [len(h) for h in hashes])
        owner = np.searchsorted(offset, at[new], side="right") - 1
        texts = [b""] * len(new)
        for i, text in enumerate(found):
            mine = np.flatnonzero(owner == i)
            data, word = text.data.tobytes(), at[new[mine]] - offset[i]
            for k, a, b in zip(mine.tolist(), text.start[word].tolist(), text.end[word].tolist()):
                texts[k] = data[a:b]
        parts = [] if self.common is None else [self.common]
        parts += [Choices.of(self.vocabulary, texts[i: i + BATCH_WORDS]) for i in range(0, len(texts), BATCH_WORDS)]
        if not parts:
            parts = [Choices.of(self.vocabulary, [])]
        self.common = None  # part of the lattices now; one copy is enough
        lattices = Choices.joined(parts)
        del parts
        lattice = place.copy()
        lattice[new] = len(self.known) + np.arange(len(new))
        room = max(0, COMMON_WORDS - len(self.known))
        again = new[count[new] > 1][:room]
        self.common = lattices.subset(np.concatenate((np.arange(len(self.known)), lattice[again])))
        self.known = np.concatenate((self.known, every[again]))
        return lattices, np.split(lattice[number], offset[1:-1])

    def pieces(self, choices: Choices, arcs: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of the arcs of several segmentations, and how many each has."""
        piece = choices.piece[arcs]
        bare = piece == FALLBACK
        if not bare.any():
            return piece, length
        char = choices.char[arcs]
        size = np.where(bare, np.maximum(1, 1 + (char > 0xFF).astype(int) + (char > 0xFFFF) + (char > 0xFFFFFF)), 1)
        at = np.repeat(np.arange(len(arcs)), size)
        nth = words.ranges(np.zeros(len(arcs), np.int64), size).astype(np.uint32)
        out = np.where(bare[at], self.vocabulary.byte_ids[(char[at] >> (np.uint32(8) * nth)) & np.uint32(0xFF)], piece[at])
        total = np.concatenate(([0], np.cumsum(size)))
        ends = np.cumsum(length)
        return out, total[ends] - total[ends - length]


_SAMPLERS: dict[str, Sampler] = {}


def _row_seeds(keys: pa.Array, seed: int) -> np.ndarray:
    """A seed per row from the key's text; rows with equal keys share it."""
    text = words.Texts(keys.cast(pa.large_string()))
    return words.mix(words.ByteHashes(text.data).of(text.bounds[:-1], text.bounds[1:]) + np.uint64(seed))


def sample_segmentations(docs: DataFrame, model_file: str, key: str = "doc_id", text: str = "text",
                         samples: int = SAMPLES, seed: int = SEED, decoded: str | None = None) -> DataFrame:
    """Up to `samples` distinct random segmentations of every text.

    Returns one row per input row and sample: the key, `sample` from 0, `ids` (pieces of
    the model), `log_prob` (natural, given the text) and `log_inclusion`. `decode_pieces`
    turns the ids back into exactly the text; with `decoded`, a column of that name has it
    already, which saves a second pass. A text with fewer segmentations has fewer
    rows; null and empty texts have one without ids. Equal keys with equal texts give
    equal samples, wherever and whenever they are drawn. Other columns are not read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared_vocabulary(model_file)
        sampler = _SAMPLERS.setdefault(model_file, Sampler(vocabulary))
        for part in (p for batch in batches for p in words.slices(batch, "text", BLOCK_BYTES)):
            text = SpacedTexts(part.column("text"), vocabulary)
            choices, (number,) = sampler.choices([text])
            seeds = _row_seeds(part.column("name"), seed)
            owner = text.doc_of_word()
            place = np.arange(len(owner)) - text.first[owner]
            mixed = words.mix(seeds[owner] + place.astype(np.uint64))
            drawn = [Paths(choices, number, words.mix(mixed + np.uint64(i))) for i in range(samples)]
            rows, arcs, sample, mass, score = [], [], [], [], []
            for row, (a, b) in enumerate(zip(text.first[:-1].tolist(), text.first[1:].tolist())):
                found_paths = sample_text(choices, [p.part(a, b) for p in drawn], number[a:b], int(seeds[row]))
                for i, (path, log_prob, inclusion) in enumerate(found_paths):
                    rows.append(row), arcs.append(path), sample.append(i)
                    mass.append(log_prob), score.append(inclusion)
            ids, length = sampler.pieces(choices, np.concatenate(arcs), np.fromiter(map(len, arcs), np.int64, len(arcs)))
            offsets = np.concatenate(([0], np.cumsum(length))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(ids.astype(np.int32)))
            columns = {"key": part.column("key").take(pa.array(rows)), "sample": pa.array(sample, pa.int32()),
                       "ids": lists, "log_prob": pa.array(mass), "log_inclusion": pa.array(score)}
            if decoded:
                columns["decoded"] = vocabulary.decode(lists)
            yield pa.RecordBatch.from_pydict(columns)

    rows = docs.select(F.col(key).alias("key"), F.col(key).cast("string").alias("name"),
                       F.col(text).cast("string").alias("text"))
    kind = rows.schema["key"].dataType.simpleString()
    found = rows.mapInArrow(run, f"key {kind}, sample int, ids array<int>, log_prob double, log_inclusion double"
                            + (", decoded string" if decoded else ""))
    return found.withColumnsRenamed({"key": key, "decoded": decoded} if decoded else {"key": key})


def decode_pieces(ids: Column | str, model_file: str) -> Column:
    """The text that pieces of the model spell; empty for null and for no pieces."""
    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return shared_vocabulary(model_file).decode(column)

    return decode(ids)


def document_segmentations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two distinct random segmentations of every document, and the text decoded from each."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return sample_segmentations(spark.read.parquet(f"{tables_dir}/documents.parquet"), model, decoded="text")
