"""Personal data: patterns against plain regular expressions, the field on other forms."""

import random
import re

import numpy as np

from tidelog.llm.personal_data import KINDS, LABELS, Field, _ALLOWED, examples, find_personal_data, luhn, pattern_spans

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    out = []
    for kind, pattern in enumerate(PLAIN):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == 0 or kind == 1 and all(int(x) < 256 for x in m.group().split("."))
                    or kind == 2 and 14 <= len(digits) <= 19 and luhn(digits) or kind == 3 and 10 <= len(digits) <= 15):
                out.append((m.start(), kind, m.end()))
    return sorted(out)


def test_patterns_equal_plain_search():
    rng = random.Random(2)
    parts = ["1", "9", "0", "25", ".", "@", "a", "-", " ", "+", "(", ")", "4539 1488 0343 6467", "é", "_", "%"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert pattern_spans(text) == plain_spans(text), text


def test_long_texts_take_linear_time():
    for part in ("a", "1", "@", "+1", "1.", "a@"):
        pattern_spans(part * 200_000)


def test_decoding_equals_trying_all_labellings():
    rng = np.random.default_rng(4)
    field = Field()
    field.number = {"x": 1, "y": 2, "z": 3}
    field.weights, field.moves = rng.normal(size=(4, LABELS)), rng.normal(size=(LABELS, LABELS))
    words = [("x",), ("z",), ("y",), ("y",), ("x",)]
    got = field.decode(words, np.array([True, False, False, True, False]))
    moves = np.where(_ALLOWED, field.moves, -1e9)
    for stretch, labels in ((words[:3], got[:3]), (words[3:], got[3:])):
        best = None
        for way in np.ndindex(*[LABELS] * len(stretch)):
            score = sum(field.weights[field.number[w[0]], y] + moves[x, y] for w, x, y in zip(stretch, (0, *way), way))
            best = max(best or (score, way), (score, way))
        assert tuple(labels) == best[1]


def made_up(rng, n):
    """Made-up texts with made-up contact data, and other numbers."""
    def text():
        number = f"+{rng.randint(1, 99)} ({rng.randint(100, 999)}) 555-{rng.randint(1000, 9999)}"
        item = rng.choice([number, f"ab{rng.randint(1, 99)}@mail.example.org", f"192.0.2.{rng.randint(1, 255)}",
                           f"version {rng.randint(1, 9)}.{rng.randint(1, 9)}", f"on 2026-0{rng.randint(1, 9)}-11", f"{rng.randint(1, 500)} times"])
        return f"Some words before {item} and others after it"
    return [text() for _ in range(n)]


def test_field_finds_other_forms(spark):
    docs = spark.createDataFrame(list(enumerate(made_up(random.Random(1), 400))), "doc_id long, text string")
    fresh = random.Random(5)
    local = [f"Please ring ({fresh.randint(100, 999)}) 555-{fresh.randint(1000, 9999)} before noon" for _ in range(50)]
    other = [f"It took {fresh.randint(1, 500)} days from 2026-0{fresh.randint(1, 9)}-11 on" for _ in range(50)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(local + other)], "doc_id long, text string")
    found = {r["doc_id"]: r for r in find_personal_data(rows, examples(docs)).collect()}
    right = [[(s["kind"], r["text"][s["start"]: s["end"]]) for s in r["spans"]] == [("phone", r["text"][12:26])]
             for r in (found[i] for i in range(50))]
    assert sum(right) >= 48
    assert sum(not found[i]["spans"] for i in range(50, 100)) >= 48


def test_odd_rows(spark, docs, no_docs):
    mail = "write to é ab@example.org, or 192.0.2.7 "
    rows = docs.unionByName(spark.createDataFrame([(1000, mail, *[None] * 4), (1000, mail, *[None] * 4)], docs.schema))
    found = find_personal_data(rows, examples(rows)).collect()
    assert len(found) == rows.count()
    twice = [r["spans"] for r in found if r["doc_id"] == 1000]
    assert [(s["kind"], mail[s["start"]: s["end"]], s["by_pattern"]) for s in twice[0]] == [
        ("email", "ab@example.org", True), ("ip", "192.0.2.7", True)] and twice[0] == twice[1]
    assert all(r["spans"] == [] for r in found if not r["text"])
    renamed = find_personal_data(rows, spans="score")
    assert renamed.columns == [c for c in rows.columns if c != "score"] + ["score"]
    assert find_personal_data(no_docs, examples(no_docs)).count() == 0
    assert KINDS == ["email", "ip", "card", "phone"]
