"""Segmentation lattices of words over the pieces of a subword vocabulary.

A word, with the mark that stands for the space before it, can be cut into pieces in
many ways. The lattice has a node between each two characters and an arc for every
piece that fits. Characters that no piece covers get an arc of byte pieces. All words
of a batch are handled together: sweeps go from position to position, over the arcs of
all words at once.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tidelog.llm import words

MARK = "▁".encode()
FALLBACK = -1


class Vocabulary:
    """Pieces of a SentencePiece model with the logarithm of their weight.

    Merge-based models score pieces by their rank, not by probability; weights then
    follow Zipf's law, 1 / (rank + 10).
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        usable = [i for i in range(size) if not (model.is_control(i) or model.is_unknown(i)
                                                 or model.is_byte(i) or model.is_unused(i))]
        self.size = size
        self.byte_ids = np.zeros(256, dtype=np.int32)
        for i in range(size):
            if model.is_byte(i):
                self.byte_ids[int(re.sub("[<>]", "", model.id_to_piece(i)), 16)] = i
        pieces = [model.id_to_piece(i).encode() for i in usable]
        scores = np.array([model.get_score(i) for i in usable])
        self.text = {i: x for i, x in zip(usable, pieces)}
        spelled = [b""] * size
        for i, x in self.text.items():
            spelled[i] = x.replace(MARK, b" ")
        for x, i in enumerate(self.byte_ids):
            spelled[i] = bytes([x])
        self.spelled = pa.array(spelled, pa.large_binary())
        self.opens = np.zeros(size, dtype=bool)
        self.opens[usable] = [x.startswith(MARK) for x in pieces]
        # white space that no piece holds: a text can be cut on both sides of it
        joined = b"".join(pieces)
        self.alone = np.zeros(256, dtype=bool)
        self.alone[[x for x in range(9, 14) if x not in joined]] = True
        self.max_chars = max(len(x.decode()) for x in pieces)
        weight = 1 / (10 + np.argsort(np.argsort(-scores, kind="stable")))
        self.log_weight = np.full(size, -30.0)
        self.log_weight[usable] = np.log(weight / weight.sum())
        self.log_byte = float(np.log(weight.min() / weight.sum()))
        ends = np.cumsum([len(x) for x in pieces])
        hashes = words.ByteHashes(np.frombuffer(joined, np.uint8)).of(
            np.concatenate(([0], ends[:-1])), ends)
        order = np.argsort(hashes)
        self.hashes, self.ids = hashes[order], np.array(usable, dtype=np.int32)[order]
        # first piece of each 22-bit prefix, and the most pieces that share one
        prefix = self.hashes >> np.uint64(42)
        starts = np.flatnonzero(np.diff(prefix.astype(np.int64), prepend=-1))
        self.at = np.full(1 << 22, -1, dtype=np.int32)
        self.at[prefix[starts]] = starts
        self.shared = int(np.diff(np.append(starts, len(prefix))).max())

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the hashes that are pieces, and the pieces."""
        at = self.at[hashes >> np.uint64(42)]
        place = np.flatnonzero(at >= 0)
        at, hashes = at[place], hashes[place]
        hit = np.zeros(len(at), dtype=bool)
        for _ in range(self.shared):
            hit |= self.hashes[at] == hashes
            at = np.where(hit, at, np.minimum(at + 1, len(self.hashes) - 1))
        return place[hit], self.ids[at[hit]]

    def decode(self, ids: pa.Array) -> pa.Array:
        """The texts of lists of pieces, without the space that opens each text."""
        ids = ids.cast(pa.large_list(pa.int32())).fill_null([])
        data = self.spelled.take(ids.flatten())
        _, offsets, content = data.buffers()
        ends = np.concatenate(([0], np.cumsum(np.asarray(ids.value_lengths(), dtype=np.int64))))
        bounds = np.frombuffer(offsets, np.int64)[ends] if len(data) else np.zeros(len(ends), np.int64)
        texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(bounds), content])
        return pc.utf8_slice_codeunits(texts.cast(pa.large_string()), 1).cast(pa.string())


class Lattice:
    """The arcs of many words. Word i has the nodes from first_node[i] to last_node[i].
    Every word begins with `mark`; without one, the words hold their own marks."""

    def __init__(self, vocabulary: Vocabulary, texts: list[bytes], mark: bytes = MARK):
        joined = np.frombuffer(b"".join(mark + x for x in texts), dtype=np.uint8)
        length = np.fromiter(map(len, texts), np.int64, len(texts)) + len(mark)
        ends = np.cumsum(length)
        self.data = joined
        char = np.flatnonzero((joined & 0xC0) != 0x80)
        first = np.searchsorted(char, ends - length)
        last = np.append(first[1:], len(char))
        word = np.repeat(np.arange(len(texts)), last - first)
        self.first_node = first + np.arange(len(texts))
        self.last_node = last + np.arange(len(texts))
        self.char_at = np.append(char, len(joined))
        hashes = words.ByteHashes(joined)
        room = last[word] - np.arange(len(char))
        source, target, piece = [], [], []
        single = np.zeros(len(char), dtype=bool)
        open_chars = np.arange(len(char))
        for size in range(1, vocabulary.max_chars + 1):
            open_chars = open_chars[room[open_chars] >= size]
            place, ids = vocabulary.find(hashes.of(self.char_at[open_chars], self.char_at[open_chars + size]))
            at = open_chars[place]
            if size == 1:
                single[at] = True
            source.append(at)
            target.append(at + size)
            piece.append(ids)
        bare = np.flatnonzero(~single)
        source.append(bare)
        target.append(bare + 1)
        piece.append(np.full(len(bare), FALLBACK, dtype=np.int32))
        at = np.concatenate(source)
        self.piece = np.concatenate(piece)
        self.char = at
        self.source = at + word[at]
        self.target = np.concatenate(target) + word[at]
        self.word = word[at]
        self.bytes = self.char_at[at + 1] - self.char_at[at]

    def scores(self, log_weight: np.ndarray, log_byte: float) -> np.ndarray:
        """The log weight of every arc."""
        return np.where(self.piece == FALLBACK, self.bytes * log_byte, log_weight[self.piece])

    def sums(self, score: np.ndarray, backward: bool = False) -> np.ndarray:
        """Per node, the log of the summed weight of all paths from the word's start, or
        with `backward` to its end."""
        here, there = (self.source, self.target) if backward else (self.target, self.source)
        level = self.last_node[self.word] - here if backward else here - self.first_node[self.word]
        total = np.full(int(self.last_node[-1]) + 1 if len(self.last_node) else 0, -np.inf)
        total[self.last_node if backward else self.first_node] = 0.0
        order = np.argsort((level << 32) + here)
        here, there, score, level = here[order], there[order], score[order], level[order]
        starts = np.flatnonzero(np.diff(here, prepend=-1))
        cuts = np.searchsorted(level[starts], np.arange(1, int(level[-1]) + 2 if len(level) else 1))
        edge = np.append(starts, len(here))
        for low, high in zip(cuts[:-1], cuts[1:]):
            if low == high:
                continue
            a, b = edge[low], edge[high]
            value = total[there[a:b]] + score[a:b]
            group = starts[low:high] - a
            top = np.maximum.reduceat(value, group)
            value = np.exp(value - np.repeat(top, np.diff(np.append(group, b - a))))
            total[here[edge[low:high]]] = top + np.log(np.add.reduceat(value, group))
        return total


_VOCABULARIES: dict[str, Vocabulary] = {}


def shared_vocabulary(model_file: str) -> Vocabulary:
    """One vocabulary per Python worker."""
    if model_file not in _VOCABULARIES:
        _VOCABULARIES[model_file] = Vocabulary(model_file)
    return _VOCABULARIES[model_file]

