"""Personal data in texts: patterns first, then a conditional random field.

Patterns find well-formed addresses and numbers. What they label in a small table of
examples, also written in other usual ways, trains a linear-chain conditional random
field over the shapes of words, which then finds forms that no pattern describes, such
as phone numbers without a plus sign. Its best labelling is found by Viterbi in numpy,
for many stretches of words at a time.

A word without digit or @ that stands between two such words is outside by definition of
the model. So a text falls into short stretches that are decoded apart, exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import words

KINDS = ["email", "ip", "card", "phone"]
SAMPLE_DOCS = 20_000
# Examples taken from one document at most, and words on each side of the data.
EXAMPLES_PER_DOC = 4
CONTEXT_WORDS = 3
SEED = 17

SPANS = "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("by_pattern", pa.bool_())])

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never begins inside a row of digits, as it would then begin at its start.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of well-formed data, in that order."""
    out = []
    at, free = text.find("@"), 0
    while at >= 0:  # the name before each @, then the domain after it
        low = at
        while low > free and text[low - 1] in _LOCAL_CHARS:
            low -= 1
        match = _DOMAIN.match(text, at) if low < at else None
        if match:
            free = match.end()
            out.append((low, 0, free))
        at = text.find("@", max(at + 1, free))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.group().split(".")):
            out.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = _NOT_DIGIT.sub("", m.group())
            if 14 <= len(digits) <= 19 and luhn(digits):
                out.append((m.start(), 2, m.end()))
    for m in _PHONE.finditer(text):
        if 10 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


_LETTERS = re.compile(r"[^\W\d_]+")
_NUMBERS = re.compile(r"[0-9]+")
_EDGES = re.compile(r"^[^\w+(]+|[^\w)]+$")


@lru_cache(maxsize=1 << 16)
def _shape(word: str) -> tuple[str, str]:
    """A word with letters as a and digits as 9; and with the number of digits."""
    core = _LETTERS.sub("a", _EDGES.sub("", word))[:60]
    return _NUMBERS.sub("9", core), _NUMBERS.sub(lambda m: str(len(m.group())), core)


class Stretches:
    """The words of some texts that the model looks at: those with a digit or @ and
    their neighbours. `opened` tells where a new stretch begins."""

    def __init__(self, texts: pa.Array):
        found = words.Texts(texts)
        data = found.data
        marks = np.concatenate(([0], np.cumsum(((data >= 48) & (data <= 57)) | (data == 64))))
        marked = marks[found.end] > marks[found.start]
        text = found.doc_of_word()
        near = marked.copy()
        if len(near) > 1:
            same = text[1:] == text[:-1]
            near[1:] |= marked[:-1] & same
            near[:-1] |= marked[1:] & same
        self.at = np.flatnonzero(near)
        self.text = text[self.at]
        self.opened = np.ones(len(self.at), dtype=bool)
        self.opened[1:] = (np.diff(self.at) > 1) | (np.diff(self.text) > 0)
        # places in characters, counted from the start of the text
        chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        base = chars[found.bounds[self.text]]
        self.start, self.end = chars[found.start[self.at]] - base, chars[found.end[self.at]] - base
        raw = data.tobytes()
        plain = ("a", "a")
        self.shapes = [_shape(raw[a:b].decode()) if m else plain
                       for a, b, m in zip(found.start[self.at], found.end[self.at], marked[self.at])]

    def features(self) -> list[tuple[str, ...]]:
        """Of each word: its shape, its lengths, and the lengths around it."""
        lengths = [s[1] for s in self.shapes]
        before = [("" if o else x) for o, x in zip(self.opened, ["", *lengths[:-1]])]
        after = [("" if o else x) for o, x in zip([*self.opened[1:], True], [*lengths[1:], ""])]
        return [("s" + s, "n" + n, "b" + b, "a" + a, "p" + b + " " + n, "q" + n + " " + a)
                for (s, n), b, a in zip(self.shapes, before, after)]


# Label 0 is outside; a kind has one label for its first word and one for the others.
LABELS = 1 + 2 * len(KINDS)
_ALLOWED = np.array([[b % 2 == 1 or b == 0 or a in (b, b - 1) for b in range(LABELS)] for a in range(LABELS)])


class Field:
    """A linear-chain conditional random field; stretches begin and end outside."""

    def __init__(self) -> None:
        self.number: dict[str, int] = {}
        self.weights = np.zeros((1, LABELS))
        self.moves = np.zeros((LABELS, LABELS))

    def encode(self, features: Sequence[tuple[str, ...]]) -> np.ndarray:
        """Feature numbers; 0, which weighs nothing, for unknown ones."""
        return np.array([[self.number.get(f, 0) for f in row] for row in features], np.int64).reshape(len(features), -1)

    def _steps(self, opened: np.ndarray) -> list[np.ndarray]:
        """Words that are the first, second, ... of their stretch, longest stretch first."""
        start = np.flatnonzero(opened)
        length = np.diff(np.append(start, len(opened)))
        start, length = start[np.argsort(-length, kind="stable")], -np.sort(-length)
        return [start[: np.searchsorted(-length, -t)] + t for t in range(length[0] if len(length) else 0)]

    def fit(self, features: Sequence[tuple[str, ...]], opened: np.ndarray, labels: np.ndarray, rounds: int = 120) -> None:
        """Maximum likelihood with a small penalty, by Adam steps over all examples."""
        for f in sorted({f for row in features for f in row}):
            self.number[f] = len(self.number) + 1
        code = self.encode(features)
        self.weights = np.zeros((len(self.number) + 1, LABELS))
        steps, n = self._steps(opened), len(code)
        closed = np.append(opened[1:], True)
        pairs = np.flatnonzero(~opened)
        order = np.argsort(code.ravel(), kind="stable")
        used, groups = np.unique(code.ravel()[order], return_index=True)
        params = [self.weights, self.moves]
        moments = [(np.zeros_like(p), np.zeros_like(p)) for p in params]
        for turn in range(1, rounds + 1):
            score = self.weights[code].sum(axis=1)
            moves = np.where(_ALLOWED, self.moves, -1e9)
            ahead, behind = np.zeros((n, LABELS)), np.zeros((n, LABELS))
            for t, at in enumerate(steps):
                ahead[at] = score[at] + (_log_sum(ahead[at - 1][:, :, None] + moves) if t else moves[0])
            for t in range(len(steps) - 2, -1, -1):
                at = steps[t][: len(steps[t + 1])]
                behind[at] = _log_sum((score[at + 1] + behind[at + 1])[:, :, None] + moves.T)
            whole = ahead + behind
            total = _log_sum(whole[:, :, None])
            seen = np.exp(whole - total)
            seen[np.arange(n), labels] -= 1
            gain = [np.zeros_like(p) for p in params]
            gain[0][used] = np.add.reduceat(seen[order // code.shape[1]], groups)
            both = np.exp(ahead[pairs - 1][:, :, None] + moves + (score + behind)[pairs][:, None, :] - total[pairs][:, :, None])
            gain[1] += both.sum(axis=0)
            np.add.at(gain[1], (labels[pairs - 1], labels[pairs]), -1)
            gain[1][0] += seen[opened].sum(axis=0)
            for p, g, (m, v) in zip(params, gain, moments):
                g = g + 0.05 * p
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= 0.2 * (m / (1 - 0.9 ** turn)) / (np.sqrt(v / (1 - 0.99 ** turn)) + 1e-8)
            self.weights[0] = 0

    def decode(self, features: Sequence[tuple[str, ...]], opened: np.ndarray) -> np.ndarray:
        """The most probable labels of all stretches."""
        score = self.weights[self.encode(features)].sum(axis=1)
        moves = np.where(_ALLOWED, self.moves, -1e9)
        best, back = np.zeros_like(score), np.zeros(score.shape, np.int8)
        steps = self._steps(opened)
        for t, at in enumerate(steps):
            if t:
                ways = best[at - 1][:, :, None] + moves
                back[at] = ways.argmax(axis=1)
                best[at] = score[at] + ways.max(axis=1)
            else:
                best[at] = score[at] + moves[0]
        out = best.argmax(axis=1)
        for t in range(len(steps) - 1, 0, -1):
            at = steps[t]
            out[at - 1] = back[at, out[at]]
        return out


def _log_sum(x: np.ndarray) -> np.ndarray:
    top = x.max(axis=1, keepdims=True)
    return (np.log(np.exp(x - top).sum(axis=1, keepdims=True)) + top)[:, 0]


def _written_otherwise(text: str, start: int, kind: int, end: int) -> Iterator[tuple[str, int, int]]:
    """The same data in other usual forms: phone numbers without plus sign or country."""
    if KINDS[kind] == "phone":
        bare = text[start + 1: end]
        local = bare[bare.find("("):] if "(" in bare else bare
        for other in {bare, local, local.replace("(", "").replace(") ", "-").replace(")", "-"), "00" + bare}:
            yield text[:start] + other + text[end:], start, start + len(other)


def examples(docs: DataFrame, key: str = "doc_id", text: str = "text", sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """A small labelled table (text, start, end, kind), read off about `sample_docs`
    documents drawn by a hash of the key: pieces of text around well-formed data, the
    same with the data written otherwise, and pieces with other numbers (kind null)."""
    share = docs.count() // sample_docs + 1
    drawn = docs.where(F.pmod(F.xxhash64(F.lit(SEED), key), F.lit(share)) == 0).select(F.col(text).cast("string").alias("text"))
    around = re.compile(r"(?:\S+\s+){0,%d}\S*\Z" % CONTEXT_WORDS), re.compile(r"\S*(?:\s+\S+){0,%d}" % CONTEXT_WORDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text").to_pylist():
                spans = pattern_spans(text or "")
                others = ((m.start(), None, m.end()) for m in _NUMBERS.finditer(text or "")
                          if not any(a < m.end() and m.start() < b for a, _, b in spans))
                for start, kind, end in [*spans[:EXAMPLES_PER_DOC], *islice(others, EXAMPLES_PER_DOC)]:
                    head = around[0].search(text[max(start - 80, 0): start]).group()
                    tail = around[1].match(text[end: end + 80]).group()
                    piece, low, high = head + text[start:end] + tail, len(head), len(head) + end - start
                    rows.append((piece, low, high, kind))
                    if kind is not None:
                        rows += [(*other, kind) for other in _written_otherwise(piece, low, kind, high)]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int64(), pa.int64(), pa.int32()))],
                    ["text", "start", "end", "kind"])

    return drawn.mapInArrow(run, "text string, start long, end long, kind int")


def train(labelled: DataFrame) -> Field | None:
    """Fit a field on a small table as `examples` makes it: (text, start, end, kind
    number or null), one piece of data per row. None without any row that has data."""
    rows = sorted(map(tuple, labelled.where("text is not null").distinct().collect()), key=repr)
    if not any(r[3] is not None for r in rows):
        return None
    found = Stretches(pa.array([r[0] for r in rows]))
    start, end = (np.array([r[i] for r in rows])[found.text] for i in (1, 2))
    kind = np.array([-1 if r[3] is None else r[3] for r in rows])[found.text]
    inside = (found.start < end) & (found.end > start) & (kind >= 0)
    begins = inside & (found.start <= start)
    # other data in the same piece is labelled too
    labels = np.where(inside, 2 * kind + np.where(begins, 1, 2), 0)
    for number, row in enumerate(rows):
        for low, other, high in pattern_spans(row[0]):
            if row[3] is None or high <= row[1] or low >= row[2]:
                at = np.arange(*np.searchsorted(found.text, [number, number + 1]))
                at = at[(found.start[at] < high) & (found.end[at] > low)]
                labels[at] = 2 * other + np.where(found.start[at] <= low, 1, 2)
    broken = ~_ALLOWED[np.where(found.opened, 0, np.concatenate(([0], labels[:-1]))), labels]
    labels[broken] -= 1
    field = Field()
    field.fit(found.features(), found.opened, labels)
    return field


def _added(field: Field, texts: pa.Array, plain: list[str | None], known: list[list[tuple[int, int, int]]]) -> Iterator[tuple[int, tuple]]:
    """(text number, span) of what the field finds apart from the known spans."""
    found = Stretches(texts)
    if not len(found.at):
        return
    labels = field.decode(found.features(), found.opened)
    first = np.flatnonzero((labels % 2 == 1))
    outside = np.flatnonzero((labels % 2 == 1) | (labels == 0) | found.opened)
    after = np.append(outside, len(labels))[np.searchsorted(outside, first, side="right")]
    for a, b in zip(first, after):
        number = int(found.text[a])
        low, high = int(found.start[a]), int(found.end[b - 1])
        core = plain[number][low:high]
        low += len(core) - len(core.lstrip("!\"#$%&'*,-./:;<=>?@[\\]^_`{|}~"))
        high -= len(core) - len(core.rstrip("!\"#$%&'(*+,-./:;<=>?@[\\]^_`{|}~"))
        if low < high and not any(x < high and low < y for x, _, y in known[number]):
            yield number, (low, (int(labels[a]) - 1) // 2, high)


def find_personal_data(docs: DataFrame, labelled: DataFrame | None = None, text: str = "text", spans: str = "spans") -> DataFrame:
    """All columns of `docs` and `spans`: kind, start and end (characters, end exclusive)
    of all personal data, ordered by start and kind; `by_pattern` tells those that a
    pattern describes.

    `labelled` is the table to train on (see `examples`); without it, or without data in
    it, only patterns are used. A column named `spans` is replaced. Null and empty texts
    have no spans; repeated rows get the same ones.
    """
    field = train(labelled) if labelled is not None else None
    shared = docs.sparkSession.sparkContext.broadcast(field)
    kept = [c for c in docs.columns if c != spans]
    source = docs.select(*[F.col(text).cast("string").alias(text) if c == text else F.col(f"`{c}`") for c in kept])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in words.slices(batch, text):
                plain = part.column(text).to_pylist()
                known = [pattern_spans(t) if t else [] for t in plain]
                every = [[(*s, True) for s in k] for k in known]
                if shared.value:
                    for number, span in _added(shared.value, part.column(text), plain, known):
                        every[number].append((*span, False))
                rows = [[{"kind": KINDS[k], "start": a, "end": b, "by_pattern": p} for a, k, b, p in sorted(e)] for e in every]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(rows, pa.list_(_SPAN))], [*kept, spans])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema)
    return source.mapInArrow(run, f"{fields}, `{spans}` {SPANS}")


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many well-formed items of each kind, their places, and the
    places of all personal data."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, examples(docs)).withColumn("sure", F.filter("spans", lambda s: s["by_pattern"]))
    written = lambda c: F.array_join(F.transform(c, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("sure", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in KINDS],
                        F.sha2(written("sure").cast("binary"), 256).alias("base_sha256"), written("spans").alias("spans"))
