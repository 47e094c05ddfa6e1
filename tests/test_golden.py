"""Small hand-made cases with known answers for every parsing rule."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.tables import envelope, lines, message, write
from tidelog.functions.text import split_fields, strict_int
from tidelog.functions.times import with_minute_time
from tidelog.plans import city, consumers, hr, keyed_store, messages, people, weblogs

UTC = dt.timezone.utc


def test_split_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([(v,) for v in ["a,,b,,", ",a", ",,", "", " b ,"]], "v string")
    got = [r[0] for r in df.select(split_fields(F.col("v"), ",")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [], [""], [" b "]]


def test_split_delimiter_is_literal(spark):
    df = spark.createDataFrame([("a|b||",), ("a.b",)], "v string")
    assert [r[0] for r in df.select(split_fields(F.col("v"), "|")).collect()] == [["a", "b"], ["a.b"]]
    assert [r[0] for r in df.select(split_fields(F.col("v"), ".")).collect()] == [["a|b||"], ["a", "b"]]


def test_strict_int(spark):
    texts = ["42", "+7", "-4", " 42", "41.5", "", "n/a", "２", "2147483648", "007"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(strict_int(F.col("t"))).collect()]
    assert got == [42, 7, -4, None, None, None, None, None, None, 7]


def test_minute_times(spark):
    texts = ["2018/5/4 19:04", "2026/03/02 09:05", "2026/13/1 1:00", "2026/2/30 1:00",
             "2026/3/2 9:05:00", "26/3/2 9:05", "2026-3-2 9:05", "", "2026/3/2 24:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = with_minute_time(df, F.col("t"), "/", "ts", bucket_label="label")
    got = [tuple(r) for r in parsed.select("label", "ts").collect()]
    assert got[0] == ("2018/05/04 19:00", dt.datetime(2018, 5, 4, 19, 4))
    assert got[1][0] == "2026/03/02 9:05"
    assert all(r == (None, None) for r in got[2:])


def _hr_tables(spark, folder):
    staff = ["1,Tom,M,d1", "2,Mary,F,d1", "3,Ann,F,d2", "4,Bob,M,d3", "5,Eve,F,d3", "6,Sam,M,d9",
             "7,Short", "8,Low,m,d1", "9,Pad, M,d1"]
    depts = ["d1,Sales,Paris", "d2,Ops,Madrid", "d3,Sales,Oslo", "d4,Legal,Rome", ",,"]
    return write(spark, folder, staff_lines=lines("/s.csv", staff), dept_lines=lines("/d.csv", depts))


def test_employee_reports(spark, scratch):
    folder = _hr_tables(spark, scratch)
    roster = hr.employee_roster(spark, folder)
    assert roster.count() == 7  # 5 matching, plus the 'm' and ' M' staff of d1
    assert sorted(map(tuple, hr.department_headcount(spark, folder).collect())) == [("Sales", 2)]
    assert sorted(map(tuple, hr.department_match_count(spark, folder).collect())) == [("Ops", 1), ("Sales", 4)]
    assert sorted(map(tuple, hr.sql_report(spark, folder).collect())) == [("Sales", 2)]


def test_employee_roster_writes_avro_once(spark, scratch):
    folder = _hr_tables(spark, scratch + "/in")
    out = scratch + "/roster.avro"
    report = hr.run_employee_roster(spark, folder, out)
    assert report == {"rejected_staff": 1, "rejected_departments": 1}
    from tidelog.sources.sinks import read_avro
    assert read_avro(spark, out).count() == 7
    try:
        hr.run_employee_roster(spark, folder, out)
        raise AssertionError("second write must fail")
    except Exception as err:
        assert "already exists" in str(err).lower() or "PATH_ALREADY_EXISTS" in str(err)


def test_sorted_people(spark, scratch):
    rows = ["Ann|Lee|30", "Bo|Kim|41", "Al|de Luca|25", "Zed|Kim|n/a", "X|Y", "Cy|Kim|41"]
    folder = write(spark, scratch, people_lines=lines("/p.txt", rows))
    got = [tuple(r) for r in people.sorted_people(spark, folder).orderBy("rank").collect()]
    assert got == [(1, "Kim Bo", 41), (2, "Kim Cy", 41), (3, "Lee Ann", 30), (4, "de Luca Al", 25)]


ACCESS = [
    "2024-01-01 10:00 - 10.0.0.1 /a 100ms - 1",
    "2024-01-01 10:01 - 10.0.0.1 /a 200ms - 2",
    "2024-01-01 10:02 - 10.0.0.2 /a 600ms - 3",
    "2024-01-01 10:03 - 10.0.0.2 /b 3ms - 4",
    "2024-01-01 10:04 - 10.0.0.3 /b 4ms - 5",
    "2024-01-01 10:05 - 10.0.0.3 nopath 9ms - 6",
    "2024-01-01 10:06 - 10.0.0.3 /c ms - 7",
    "too short",
]


def test_url_latency_and_fold(spark, scratch):
    first5 = write(spark, scratch + "/a", access_lines=lines("/l1", ACCESS[:5]))
    assert sorted(map(tuple, weblogs.url_latency(spark, first5).collect())) == [("/a", 300), ("/b", 3)]
    folder = write(spark, scratch + "/b", access_lines=lines("/l1", ACCESS))
    got = sorted(map(tuple, weblogs.url_latency_pairwise(spark, folder).collect()))
    assert got == [("/a", 375), ("/b", 3), ("NAN", 1)]
    assert sorted(map(tuple, weblogs.url_hit_count(spark, folder).collect())) == [("/a", 3), ("/b", 2), ("/c", 1)]
    status = {r["line_no"]: r["status"] for r in weblogs.access_log_load(spark, folder).collect()}
    assert status == {1: "ok", 2: "ok", 3: "ok", 4: "ok", 5: "ok", 6: "invalid", 7: "invalid", 8: "arity"}


def test_url_latency_text_output(spark, scratch):
    folder = write(spark, scratch + "/in", access_lines=lines("/l1", ACCESS[:5]))
    report = weblogs.run_url_latency(spark, folder, scratch + "/out")
    assert report == {"left_out": 0}
    assert sorted(r[0] for r in spark.read.text(scratch + "/out").collect()) == ["(/a,300)", "(/b,3)"]


def test_city_activity_counts(spark, scratch):
    cells = [("u1", "info", "city", "Oslo", 10), ("u2", "info", "city", "Oslo", 10),
             ("u2", "info", "city", "Rome", 5), ("u3", "stat", "score", "1", 1)]
    acts = [("u1,w,2018-5-17 09:00", "2018-05-17 09:00:01"), ("u1,r,2018-5-17 09:04", "2018-05-17 09:04:01"),
            ("u9,w,2018-5-17 09:01", "2018-05-17 09:01:01"), ("u2,w,2018-5-17 09:03", "2018-05-17 09:03:01"),
            ("u2,w,2018-5-17 09:05", "2018-05-17 09:05:01"), ("u2,w,2018-5-17 9:5:00", "2018-05-17 09:05:02")]
    log = [message("actions", 0, i, envelope(p), ts) for i, (p, ts) in enumerate(acts)]
    folder = write(spark, scratch, topic_log=log, cells=cells)
    cum = {r["row_key"]: r["count"] for r in city.city_activity_cumulative(spark, folder).collect()}
    assert cum == {"2018-05-17 9:00 Oslo": 3, "2018-05-17 9:00 null": 1, "2018-05-17 9:05 Oslo": 1}
    users = {r["row_key"]: r["users"] for r in city.city_activity_distinct_users(spark, folder).collect()}
    assert users == {"2018-05-17 9:00 Oslo": 2, "2018-05-17 9:00 null": 1, "2018-05-17 9:05 Oslo": 1}
    statuses = sorted(r["status"] for r in city.action_load(spark, folder).collect())
    assert statuses == ["invalid"] + ["ok"] * 5


def test_city_asof_uses_version_at_arrival(spark, scratch):
    # u1 lived in Oslo, moved to Rome at 09:02:00.000 (epoch ms version).
    moved = int(dt.datetime(2018, 5, 17, 9, 2, tzinfo=UTC).timestamp() * 1000)
    cells = [("u1", "info", "city", "Oslo", moved - 3_600_000 * 5), ("u1", "info", "city", "Rome", moved)]
    acts = [("u1,w,2018-5-17 09:00", "2018-05-17 09:01:59.999"), ("u1,w,2018-5-17 09:01", "2018-05-17 09:02:00"),
            ("u1,w,2018-5-17 09:06", "2018-05-17 13:00:00"), ("u1,w,2018-5-17 03:00", "2018-05-17 03:00:00")]
    log = [message("actions", 0, i, envelope(p), ts) for i, (p, ts) in enumerate(acts)]
    folder = write(spark, scratch, topic_log=log, cells=cells)
    got = sorted((r["bucket_start"].strftime("%H:%M"), r["city"], r["count"])
                 for r in city.city_activity_asof(spark, folder).collect())
    assert got == [("03:00", None, 1), ("09:00", "Oslo", 1), ("09:00", "Rome", 1), ("09:05", "Rome", 1)]


def test_keyed_store_operations(spark, scratch):
    cells = [("r1", "f", "a", "x", 1), ("r2", "f", "a", "y", 2), ("r1", "f", "b", "z", 3),
             ("r3", "f", "b", "q", 4), ("r1", "f", "a", "w", 5), ("r1", "f", "a", "w", 5)]
    changes = [("r1", "f", "a", None, 7, "delete"), ("r2", "f", "a", "", 3, "put"),
               ("r9", "f", "a", "n", 1, "put"), ("r3", "f", "b", "old", 3, "put")]
    folder = write(spark, scratch, cells=cells, cell_changes=changes)
    latest = {(r[0], r[2]): (r[3], r[4]) for r in keyed_store.cell_latest(spark, folder).collect()}
    assert latest == {("r1", "a"): ("w", 5), ("r2", "a"): ("y", 2), ("r1", "b"): ("z", 3), ("r3", "b"): ("q", 4)}
    upsert = {(r[0], r[2]): r[3] for r in keyed_store.cell_upsert(spark, folder).collect()}
    assert upsert[("r2", "a")] == "" and upsert[("r9", "a")] == "n" and upsert[("r3", "b")] == "q"
    deleted = {(r[0], r[2]) for r in keyed_store.cell_delete(spark, folder).collect()}
    assert deleted == {("r2", "a"), ("r1", "b"), ("r3", "b")}
    applied = {(r[0], r[2]): r[3] for r in keyed_store.cell_apply_changes(spark, folder).collect()}
    assert applied == {("r2", "a"): "", ("r1", "b"): "z", ("r3", "b"): "q", ("r9", "a"): "n"}


def test_offsets(spark, scratch):
    log = [message("t", 0, o, b"x" * 12, "2024-01-01 00:00:00") for o in range(6)]
    log += [message("t", 1, o, b"x" * 12, "2024-01-01 00:00:00") for o in range(2)]
    ts = dt.datetime(2024, 1, 1, tzinfo=UTC)
    ledger = [("g", "t", 0, 0, 2, 0, ts), ("g", "t", 0, 2, 4, 1, ts), ("g", "t", 0, 2, 4, 1, ts)]
    folder = write(spark, scratch, topic_log=log, offset_ledger=ledger)
    pos = {r["partition"]: r["next_offset"] for r in consumers.resume_positions(spark, folder).collect()}
    assert pos == {0: 4, 1: 0}
    lag = {r["partition"]: (r["end_offset"], r["lag"]) for r in consumers.consumer_lag(spark, folder).collect()}
    assert lag == {0: (6, 2), 1: (2, 2)}
    replay = {r["partition"]: r["replay_offset"] for r in consumers.resume_replay(spark, folder).collect()}
    assert replay == {0: 2}
    audit = consumers.offset_ledger_check(spark, folder).first()
    assert (audit["entries"], audit["repeated"], audit["open_entries"], audit["uncovered"]) == (3, 1, 0, 0)


def test_topic_archive_appends_only_new_messages(spark, scratch):
    from tidelog.plans.archive import read_archive, run_topic_archive

    first = [message("visits", 0, o, envelope("x"), "2024-01-01 23:59:59") for o in range(3)]
    folder = write(spark, scratch + "/a", topic_log=first)
    archive = scratch + "/archive"
    assert run_topic_archive(spark, folder, archive)["archived"] == 3
    assert run_topic_archive(spark, folder, archive)["archived"] == 0
    more = first + [message("visits", 0, 3, None, "2024-01-02 00:00:01", key=None),
                    message("actions", 1, 0, b"{}", "2024-01-02 00:00:02")]
    folder2 = write(spark, scratch + "/b", topic_log=more)
    assert run_topic_archive(spark, folder2, archive)["archived"] == 2
    rows = read_archive(spark, archive).collect()
    assert sorted((r["topic"], r["offset"], str(r["day"])) for r in rows) == [
        ("actions", 0, "2024-01-02"), ("visits", 0, "2024-01-01"), ("visits", 1, "2024-01-01"),
        ("visits", 2, "2024-01-01"), ("visits", 3, "2024-01-02")]


def test_text_scan_keeps_file_order(spark, scratch):
    import os

    from tidelog.operators.records import parse_staff
    from tidelog.sources.lines import text_scan

    os.makedirs(scratch + "/in")
    with open(scratch + "/in/a.csv", "w", encoding="utf-8") as fh:
        fh.write("1,Tom,M,d1\n2,Mary,F,d1,\n\n,,\n")
    lines = text_scan(spark, scratch + "/in").orderBy("path", "block", "position")
    assert [r["value"] for r in lines.collect()] == ["1,Tom,M,d1", "2,Mary,F,d1,", "", ",,"]
    parsed = parse_staff(lines, keep=["position"]).orderBy("position").collect()
    assert [r["status"] for r in parsed] == ["ok", "ok", "arity", "arity"]


def test_socket_source_builds_a_stream(spark):
    from tidelog.sources.lines import socket_line_stream

    # Only the plan is built; no connection is opened until a query starts.
    assert socket_line_stream(spark, "localhost", 9999).isStreaming


def test_text_lines_round_trip_over_many_splits(spark, scratch):
    import os

    from tidelog.sources.lines import text_lines

    rng = random.Random(9)
    files = {}
    for name in ("a.log", "b.log", "c.log"):
        content = []
        for i in range(rng.randint(0, 400)):
            kind = rng.random()
            if kind < 0.1:
                content.append("")
            elif kind < 0.15:
                content.append("x" * rng.randint(100, 3000))
            else:
                content.append(f"{i} é,{'w ' * rng.randint(0, 5)},")
        files[name] = content
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in content))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        assert spark.read.text(scratch).rdd.getNumPartitions() > 3 * len(files)
        got = [(os.path.basename(r["path"]), r["line_no"], r["value"]) for r in text_lines(spark, scratch).collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = [(name, i + 1, v) for name, content in files.items() for i, v in enumerate(content)]
    assert sorted(got) == sorted(want)


def test_redelivery_report_and_dedup_on_repeated_key_value_pairs(spark, scratch):
    t = "2026-03-02 10:00:00"
    rows = [message("actions", 0, 0, envelope("1,w,2026-3-2 10:00"), t),
            message("actions", 0, 3, envelope("1,w,2026-3-2 10:00"), t),  # re-delivered copy
            message("actions", 0, 4, envelope("1,w,2026-3-2 10:00"), t, key="v"),  # other key: distinct
            message("actions", 0, 5, None, t),  # tombstones of one key repeat each other
            message("actions", 0, 6, None, t),
            message("actions", 1, 0, b"x", t, key=None),
            message("actions", 1, 1, b"x", t, key=None),
            message("visits", 0, 0, b"{}", t)]
    folder = write(spark, scratch, topic_log=rows)
    got = sorted(tuple(r) for r in messages.topic_redelivery_report(spark, folder).collect())
    assert got == [("actions", 0, 5, 3, 2), ("actions", 1, 2, 1, 1), ("visits", 0, 1, 1, 0)]
    kept = sorted((r["topic"], r["partition"], r["offset"]) for r in messages.topic_dedup(spark, folder).collect())
    assert kept == [("actions", 0, 0), ("actions", 0, 4), ("actions", 0, 5), ("actions", 1, 0), ("visits", 0, 0)]
    hot = sorted((r["topic"], r["partition"], r["messages"], round(r["share"], 4))
                 for r in messages.topic_partition_hotspots(spark, folder).collect())
    assert hot == [("actions", 0, 5, round(5 / 7, 4)), ("actions", 1, 2, round(2 / 7, 4)), ("visits", 0, 1, 1.0)]


def test_dedup_matches_brute_force_with_a_hot_pair(spark, scratch):
    rng = random.Random(13)
    rows, seen, want = [], set(), set()
    for off in range(600):
        part = rng.choice([0, 1])
        if off % 3 == 0:
            key, value = "1000000007", None  # a third of all rows: one key's tombstones
        else:
            key, value = rng.choice(["a", "b", None]), envelope(f"{rng.randint(0, 40)},w,2026-3-2 10:00")
        rows.append(message("actions", part, off, value, "2026-03-02 10:00:00", key=key))
        pair = (part, key, value)
        if pair not in seen:
            seen.add(pair)
            want.add((part, off))
    folder = write(spark, scratch, topic_log=rows)
    got = {(r["partition"], r["offset"]) for r in messages.topic_dedup(spark, folder).collect()}
    assert got == want
