"""Periodic runs against trying every period."""

import random

import numpy as np
import pyarrow as pa

from tidelog.llm import words
from tidelog.llm.periodic_runs import find_runs, run_report, runs_of


def every_run(text):
    found = set()
    for q in range(1, len(text) // 3 + 1):
        same = [text[i] == text[i + q] for i in range(len(text) - q)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i > start and i - start + q >= max(24, 3 * q):
                    found.add((start, i - start + q, q))
                start = i + 1
    return sorted(r for r in found if not any(r[:2] == o[:2] and o[2] < r[2] for o in found))


def made_up(rng):
    letters, out, size = "abcd"[: rng.randint(1, 4)], [], rng.choice([0, 10, 40, 120, 200])
    while len(out) < size:
        out += rng.choices(letters, k=rng.randint(1, rng.choice([3, 10, 30]))) * rng.choice([1, 1, 3, 4, 8])
        out += [rng.choice("xyz")] * (rng.random() < 0.3)
    return out


def test_runs_equal_trying_every_period():
    rng, total = random.Random(1), 0
    for _ in range(400):
        texts = [made_up(rng) for _ in range(rng.randint(1, 5))]
        found = words.Texts(pa.array([" ".join(t) for t in texts]))
        runs = runs_of(found)
        owner = np.searchsorted(found.first, runs[0], side="right") - 1
        for number, text in enumerate(texts):
            got = [(int(s - found.first[number]), int(e - s), int(p)) for s, e, p in runs[:, owner == number].T]
            assert got == every_run(text), text
            total += len(got)
    assert total > 500


def test_odd_rows(spark, docs, no_docs):
    found = find_runs(docs, runs="score").collect()
    assert len(found) == docs.count()
    for r in found:
        text = (r["text"] or "")
        kept = [w for w in text.translate({c: " " for c in range(9, 14)}).split(" ") if w]
        assert r["n_words"] == len(kept)
        runs = [tuple(x) for x in r["score"]]
        assert runs == every_run(kept)
        gone = {i for s, n, p in runs for i in range(s + p, s + n)}
        assert r["collapsed"] == " ".join(w for i, w in enumerate(kept) if i not in gone)
    assert find_runs(no_docs).count() == 0


def test_report_takes_the_run_with_most_repetitions(spark):
    text = " ".join(["a b c"] * 9 + ["x"] + ["d e"] * 14 + ["y"] + ["f g"] * 14)
    row = run_report(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 28, 28, 2, 14000)
    assert tuple(row[1])[1:6] == (0, None, None, None, None)
