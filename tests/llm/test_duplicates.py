"""Duplicate operators against plain versions that compare everything with everything."""

import os
import random
import re

import pyarrow as pa
import xxhash

from tests.llm.conftest import sentence
from tidelog import session
from tidelog.llm import near_lines
from tidelog.llm.near_lines import drop_repeated_lines, marks
from tidelog.llm.repeated_passages import drop_repeated_passages
from tidelog.llm.simhash import Tree, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def fingerprint(text):
    words = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(words[i: i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates(docs, no_docs):
    rows = [(r["doc_id"], r["text"]) for r in docs.collect()]
    prints = [fingerprint(t) for _, t in rows]
    group = list(range(len(rows)))
    for _ in rows:
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 3)
                 for i in range(len(rows))]
    least = {g: min(k for (k, _), h in zip(rows, group) if h == g and k is not None) for g in group}
    want = sorted((k or -1, f"{p:016x}", least[g]) for (k, _), p, g in zip(rows, prints, group))
    got = near_duplicates(docs).collect()
    assert sorted((r[0] or -1, r[1], r[2]) for r in got) == want
    assert near_duplicates(no_docs).count() == 0


def test_tree_joins_what_is_near():
    values = [v << 20 | v for v in range(0, 4096, 5)]
    tree = Tree(3)
    for value in values:
        tree.add(value)
    group = {v: v for v in values}
    for a in values:
        near = {group[b] for b in values if (a ^ b).bit_count() <= 3}
        group = {v: min(near) if g in near else g for v, g in group.items()}
    found = {v: tree.values[tree.root(i)] for i, v in enumerate(values)}
    pairs = {(group[v], found[v]) for v in values}
    assert len(pairs) == len(set(group.values())) == len(set(found.values()))


def near(a, b):
    most = max(1, max(len(a), len(b)) // 20)
    if min(len(a), len(b)) < 5 or abs(len(a) - len(b)) > most:
        return False
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1] <= most


def test_lines_with_more_edits(spark):
    rng = random.Random(6)
    long, short, template = (sentence(rng, n).split() for n in (97, 6, 60))
    lines = [long, [*long[:30], "x", *long[31:60], *long[61:]], short, [*short[:2], "x", *short[3:]],
             [*long[:9], *["x"] * 5, *long[14:]]]
    for _ in range(60):  # copies of a template, some near each other only
        copy = list(rng.choice([template, *lines[5:]]))
        for _ in range(rng.randint(1, 4)):
            at = rng.randrange(len(copy))
            copy[at: at + rng.randint(0, 1)] = rng.choice([[], ["y"], [sentence(rng, 1)]])
        lines.append(copy)
    want = {i for i, x in enumerate(lines) if any(near(x, y) for y in lines[:i])}
    assert {1, 3} <= want and 4 not in want
    rows = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    assert {r["doc_id"] for r in drop_repeated_lines(rows).collect() if r["n_removed"]} == want


def test_copies_unlike_the_earliest_are_not_all_paired(spark, monkeypatch):
    template = sentence(random.Random(8), 70).split()
    # the earliest line has all words of the others and too many more to be near them
    lines = [[*template, *(f"additional{i}" for i in range(4))],
             *[[*template[:i], f"y{i}", *template[i + 1:]] for i in range(11, 50)]]
    made, verified = [], near_lines._verified

    def count(pairs, candidates):
        made.append(pairs.count())
        return verified(pairs, candidates)

    monkeypatch.setattr(near_lines, "_verified", count)
    rows = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lines)], "doc_id long, text string")
    want = {i for i, x in enumerate(lines) if any(near(x, y) for y in lines[:i])}
    got = {r["doc_id"] for r in drop_repeated_lines(rows).collect() if r["n_removed"]}
    assert got == want == set(range(2, len(lines)))
    assert max(made) <= 3 * len(lines), made


def test_line_dedup_leaves_one_small_table(docs, monkeypatch, tmp_path):
    monkeypatch.setattr(session, "work_dir", lambda spark: f"{tmp_path}")
    drop_repeated_lines(docs).collect()
    assert [name.rsplit("-", 1)[0] for name in os.listdir(tmp_path) if not name.startswith(".")] == ["repeated-lines"]


def test_repeated_lines(docs, no_docs):
    rows = sorted({(r["doc_id"], r["text"]) for r in docs.collect() if r["doc_id"] is not None}, key=lambda r: r[0])
    seen, want = [], {None: [r["text"] for r in docs.collect() if r["doc_id"] is None][0]}
    for key, text in rows:
        kept = []
        for line in text.split("\n") if text is not None else []:
            words = WORD.findall(line)
            if not any(words == s or near(words, s) for s in seen if words):
                kept.append(line)
            seen.append(words)
        want[key] = "\n".join(kept) if text is not None else None
    got = drop_repeated_lines(docs)
    assert got.columns == [c for c in docs.columns if c != "n_removed"] + ["n_removed"]
    assert all(r["text"] == want[r["doc_id"]] for r in got.collect()) and got.count() == docs.count()
    assert drop_repeated_lines(no_docs).count() == 0


def test_repeated_passages(docs, no_docs):
    rows = docs.select("doc_id", "text").collect()
    words = {r["doc_id"]: WORD.findall(r["text"] or "") for r in rows}
    first = {}
    for key in sorted(k for k in words if k is not None):
        for i in range(len(words[key]) - 19):
            first.setdefault(tuple(words[key][i: i + 20]), key)
    got = drop_repeated_passages(docs, size=20).collect()
    assert len(got) == len(rows)
    for row in got:
        own, gone = words[row["doc_id"]], set()
        for i in range(len(own) - 19 if row["doc_id"] is not None else 0):
            if first[tuple(own[i: i + 20])] < row["doc_id"]:
                gone |= set(range(i, i + 20))
        assert row["text"] == " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (row["n_words"], row["n_removed"]) == (len(own), len(gone))
    assert drop_repeated_passages(no_docs).count() == 0


def test_an_edit_changes_two_marks_at_most():
    rng = random.Random(9)
    line = sentence(rng, 200).split()
    for edits in range(1, 40):
        other = list(line)
        for _ in range(edits):
            at = rng.randrange(len(other))
            other[at: at + rng.randint(0, 1)] = rng.choices(line + ["new"], k=rng.randint(0, 1))
        assert sum((a ^ b).bit_count() if a ^ b >= 0 else 64 - (~(a ^ b)).bit_count()
                   for a, b in zip(marks(" ".join(line)), marks(" ".join(other)))) <= 2 * edits


def test_near_lines_share_a_difference_from_any_model():
    rng = random.Random(12)
    template = sentence(rng, 64).split()
    lines = []
    for _ in range(60):
        copy = list(rng.choice([template, *lines]))
        for _ in range(rng.randint(1, 3)):
            at = rng.randrange(len(copy))
            copy[at: at + rng.randint(0, 1)] = rng.choice([[], [copy[0]], [sentence(rng, 1)]])
        lines.append(copy)
    texts = [" ".join(x) for x in lines]
    for model in (texts[0], texts[-1], sentence(rng, 90)):
        held, sought, bits = (x.to_pylist() for x in near_lines.differences(pa.array(texts), pa.array([model] * 60)))
        assert bits == [marks(x) for x in texts]
        pairs = [(i, j) for i, x in enumerate(lines) for j, y in enumerate(lines) if i != j and near(x, y)]
        one_near = [near(x, model.split()) for x in lines]
        assert len(pairs) > 60 and all(one_near[i] or set(sought[i]) & set(held[j]) for i, j in pairs)
