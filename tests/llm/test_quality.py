"""Rules, the attention classifier and benchmark leaks."""

import random

import numpy as np

from tests.llm.conftest import sentence
from tidelog.llm import words
from tidelog.llm.passage_attention import FEATURES, AttentionNetwork, score_quality
from tidelog.llm.rule_forest import COUNTS, judge
from tidelog.llm.template_leaks import template_leaks

LABELS = "doc_id long, quality int"


def corpus(spark, n, every=4):
    """Made-up documents, one in `every` with symbols after each word."""
    rng = random.Random(8)
    rows = [(i, " ".join(w + "$#" * (i % every == 0) for w in sentence(rng, rng.randint(60, 200)).split())) for i in range(n)]
    return spark.createDataFrame(rows, "doc_id long, text string"), [(i, int(i % every != 0)) for i in range(n)]


def test_rules_find_unusual_documents(spark, docs, no_docs):
    rows, labels = corpus(spark, 400, every=20)
    found = judge(rows, spark.createDataFrame(labels, LABELS)).collect()
    kept = [r["kept"] for r in found if r["doc_id"] % 20]
    assert sum(kept) >= 0.98 * len(kept)
    assert sum(r["kept"] for r in found if r["doc_id"] % 20 == 0) <= 2
    odd = judge(docs, spark.createDataFrame([(None, None), (0, 1)], LABELS))
    assert odd.count() == docs.count() and odd.columns[1:6] == COUNTS
    counts = {r["doc_id"]: tuple(r[1:6]) for r in odd.collect()}
    assert counts[22 * 7 % 101] == (600, 1800, 0, 0, 600)  # "the the the ..."
    assert judge(no_docs, spark.createDataFrame([], LABELS)).count() == 0


def test_quality_on_held_out_documents(spark, docs, no_docs):
    rows, labels = corpus(spark, 400)
    known = spark.createDataFrame([x for x in labels if x[0] < 250], LABELS)
    scores = {r["doc_id"]: r["score"] for r in score_quality(rows, known).collect()}
    assert all((scores[i] >= 0.7) == bool(label) for i, label in labels if i >= 250)
    odd = score_quality(docs, spark.createDataFrame([(0, 1), (7, 0), (None, 1), (14, None)], LABELS))
    assert odd.count() == docs.count() and all(0 <= r["score"] <= 1 for r in odd.collect())
    assert score_quality(no_docs, known).count() == 0


def test_gradients():
    rng = np.random.default_rng(1)
    network = AttentionNetwork(FEATURES, 1)
    network.p = {k: v.astype(float) for k, v in network.p.items()}
    x, count, label = rng.random((7, FEATURES)), np.array([3, 1, 3]), np.array([1.0, 0.0, 1.0])

    def loss():
        score, _ = network.forward(x, count)
        return -np.mean(label * np.log(score) + (1 - label) * np.log(1 - score))

    for name, grad in network.gradients(x, count, label, np.ones(3)).items():
        at = np.unravel_index(np.argmax(np.abs(grad)), grad.shape)
        network.p[name][at] += 1e-5
        high = loss()
        network.p[name][at] -= 2e-5
        assert abs((high - loss()) / 2e-5 - grad[at]) < 1e-6
        network.p[name][at] += 1e-5


def test_leaks_with_other_values(spark, docs, no_docs):
    item = "A train leaves the old town at 9 and travels 120 km while Anna waits 120 minutes near the quiet river bank"
    items = spark.createDataFrame([(1, item), (2, None), (3, "short"), (1, item)], "item_id long, text string")
    rows = [(1, f"Before it. {item} And after."), (2, item.upper()), (None, item), (5, " ".join(item.split()[:9])),
            (3, item.replace("120", "75").replace("Anna", "Boris")),  # other values, still consistent
            (4, item.replace("120 km", "75 km"))]  # one value for two: another question
    found = template_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert sorted((r["doc_id"], r["item_id"]) for r in found) == [(1, 1), (2, 1), (3, 1)]
    assert {r["doc_id"]: r["n_changed"] > 0 for r in found} == {1: False, 2: False, 3: True}
    assert template_leaks(docs, items).count() == template_leaks(no_docs, items).count() == 0


def test_edited_leaks_at_any_place(spark):
    item = sentence(random.Random(4), 20).split()
    edited = [*item[:6], "other", *item[7:13], "other", *item[14:]]  # runs of six words are left
    rows = [(i, " ".join(["before"] * i + edited)) for i in range(12)]
    found = template_leaks(spark.createDataFrame(rows, "doc_id long, text string"),
                           spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_shared"]) for r in found) == [(i, 18) for i in range(12)]


def test_short_texts_are_hashed_with_small_tables(monkeypatch):
    monkeypatch.setattr(words, "_known_powers", {})
    hashes = words.ByteHashes(np.arange(100, dtype=np.uint8))
    assert len(hashes.inverse) < 1000
    size = words.SLICE_BYTES + 5  # longer than a slice: hashed the same, and its tables are not kept
    long = words.ByteHashes(np.arange(size) % 100)
    assert long.of(np.array([100]), np.array([200])) == hashes.of(np.array([0]), np.array([100]))
    assert sum(len(x[0]) for x in words._known_powers.values()) < 1000
