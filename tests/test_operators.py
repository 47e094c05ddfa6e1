"""Operators against brute-force versions, with chunk and block sizes small
enough that every distributed path runs."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from tidelog.operators.asof import asof_lookup
from tidelog.operators.fold import compose, half_step, pairwise_fold, summarize
from tidelog.operators.offsets import below_from_blocks, count_below, end_offset_at, merged_ranges, offset_blocks
from tidelog.operators.ordering import global_rank, max_before
from tidelog.operators.quantiles import nearest_rank_percentiles


def naive_fold(xs):
    r = xs[0]
    for x in xs[1:]:
        r = half_step(r, x)
    return r


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(-(2 ** 31), 2 ** 31 - 1), min_size=1, max_size=150), st.data())
def test_fold_summaries_compose_exactly(xs, data):
    cuts = sorted(set(data.draw(st.lists(st.integers(1, max(1, len(xs) - 1)), max_size=5))))
    cuts = [c for c in cuts if 0 < c < len(xs)]
    acc = None
    for a, b in zip([0] + cuts, cuts + [len(xs)]):
        run = summarize(xs[a:b])
        acc = run if acc is None else compose(acc, run)
    assert acc.first() == naive_fold(xs)


def test_pairwise_fold_long_keys_match_naive(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for key, n in [("hot", 400), ("warm", 45), ("cold", 3), ("neg", 60)]:
        values = []
        for i in range(n):
            path, line = f"p{i % 3}", i
            v = rng.choice([rng.randint(-50, 50), rng.randint(0, 5000)])
            rows.append((key, path, line, v))
        ordered = sorted((p, l, v) for k, p, l, v in rows if k == key)
        expected[key] = naive_fold([v for _, _, v in ordered])
    df = spark.createDataFrame(rows, "k string, path string, line long, v int")
    got = pairwise_fold(df, "k", ["path", "line"], "v", "r", chunk_rows=8, fan_in=3)
    assert {r["k"]: r["r"] for r in got.collect()} == expected


def test_global_rank_matches_sort(spark):
    rng = random.Random(3)
    rows = [(rng.choice(["a", "b", "B", "é", "z ", " z"]) + str(rng.randint(0, 30)), rng.randint(0, 5))
            for _ in range(500)]
    df = spark.createDataFrame(rows, "name string, age int").repartition(7)
    got = global_rank(df, ["name", "age"]).orderBy("rank").collect()
    assert [r["rank"] for r in got] == list(range(1, 501))
    assert [(r["name"], r["age"]) for r in got] == sorted(rows, key=lambda t: (t[0].encode(), t[1]))


def test_asof_lookup_matches_brute_force(spark):
    rng = random.Random(11)
    versions = [(k, rng.randint(0, 10_000), f"c{i}") for i, k in
                enumerate(rng.choice(["u1", "u2", "u3"]) for _ in range(40))]
    versions = list({(k, t): (k, t, v) for k, t, v in versions}.values())
    facts = [(rng.choice(["u1", "u2", "u3", "u4"]), rng.randint(0, 10_000), i) for i in range(300)]
    fdf = spark.createDataFrame(facts, "user string, ms long, id int")
    vdf = spark.createDataFrame(versions, "key string, version long, value string")
    got = asof_lookup(fdf, vdf, key="user", fact_ms="ms", version_key="key", version_ms="version",
                      value="value", result="city", chunk_ms=500)
    result = {r["id"]: r["city"] for r in got.collect()}
    for user, ms, i in facts:
        older = [(t, v) for k, t, v in versions if k == user and t <= ms]
        assert result[i] == (max(older)[1] if older else None)


def test_count_below_matches_brute_force(spark):
    rng = random.Random(5)
    offsets = sorted(rng.sample(range(0, 3000), 700))
    log = spark.createDataFrame([("t", 0, o) for o in offsets] + [("t", 1, o) for o in range(10)],
                                "topic string, partition int, offset long")
    points = [("t", 0, p) for p in [0, 1, 5, 999, 1000, 1001, 2999, 3000, 5000]] + [("t", 1, 4), ("t", 2, 3)]
    pdf = spark.createDataFrame(points, "topic string, partition int, point long")
    got = {(r["partition"], r["point"]): r["below"] for r in count_below(log, pdf, block=64).collect()}
    blocks = offset_blocks(log, pdf, block=64)
    one_pass = {(r["partition"], r["point"]): r["below"]
                for r in below_from_blocks(blocks, pdf, block=64).collect()}
    for _, part, p in points:
        pool = offsets if part == 0 else (list(range(10)) if part == 1 else [])
        assert got[(part, p)] == one_pass[(part, p)] == sum(1 for o in pool if o < p)


def test_merged_ranges(spark):
    ledger = spark.createDataFrame(
        [Row(group_id="g", topic="t", partition=0, from_offset=a, until_offset=b)
         for a, b in [(0, 5), (5, 8), (10, 12), (11, 15), (20, None), (30, 30)]])
    got = sorted((r["lo"], r["hi"]) for r in merged_ranges(ledger).collect())
    assert got == [(0, 8), (10, 15), (20, 21)]


def test_max_before_matches_brute_force(spark):
    import datetime as dt
    rng = random.Random(11)
    base = dt.datetime(2026, 3, 2)
    times = sorted(rng.sample(range(0, 5 * 86_400), 300))
    rows = [(base + dt.timedelta(seconds=t), rng.choice([None, rng.randint(-1000, 1000)])) for t in times]
    df = spark.createDataFrame(rows, "t timestamp, v int")
    got = {r["t"]: r["m"] for r in max_before(df, "t", "v", "m", block_seconds=3_600).collect()}
    for i, (t, _) in enumerate(rows):
        earlier = [v for _, v in rows[:i] if v is not None]
        assert got[t] == (max(earlier) if earlier else None)


def test_nearest_rank_percentiles_match_sorted_values(spark):
    import math
    rng = random.Random(5)
    rows = []
    for g, n in [("hot", 700), ("one", 1), ("ties", 40), ("nulls", 6)]:
        for _ in range(n):
            v = rng.choice([7, 7, 7, 9]) if g == "ties" else rng.randint(-20, 3000)
            rows.append((g, None if g == "nulls" and rng.random() < 0.5 else v))
    rows.append(("empty", None))
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r["g"]: r for r in nearest_rank_percentiles(df, ["g"], "v", (1, 50, 95, 99, 100)).collect()}
    for g in {g for g, _ in rows}:
        values = sorted(v for k, v in rows if k == g and v is not None)
        if not values:
            assert g not in got
            continue
        assert got[g]["messages"] == len(values)
        for p in (1, 50, 95, 99, 100):
            assert got[g][f"p{p}"] == values[math.ceil(p * len(values) / 100) - 1]


def test_end_offset_at_matches_brute_force(spark):
    import datetime as dt
    rng = random.Random(3)
    base = dt.datetime(2026, 3, 2)
    msgs = []
    for part, n in [(0, 300), (1, 20)]:
        for off in range(n):
            # Timestamps mostly rise with the offset, sometimes not.
            jitter = rng.choice([0, 0, 0, -90, 45])
            msgs.append(("t", part, off * 3, base + dt.timedelta(seconds=off * 7 + jitter)))
    log = spark.createDataFrame(msgs, "topic string, partition int, offset long, timestamp timestamp")
    points = [("t", p, base + dt.timedelta(seconds=s)) for p in (0, 1, 2) for s in (-500, 0, 7, 333, 1000, 5000)]
    pts = spark.createDataFrame(points, "topic string, partition int, at timestamp")
    got = {(r["partition"], r["at"]): r["end_offset"]
           for r in end_offset_at(log, pts, chunk_seconds=120).collect()}
    for _, p, at in points:
        seen = [o for _, q, o, ts in msgs if q == p and ts <= at]
        assert got[(p, at)] == (max(seen) + 1 if seen else None)
