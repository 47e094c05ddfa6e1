"""Streaming jobs on small made-up files: per-batch results, restarts from
the checkpoint, idempotent re-runs, the offset ledger and the watermark."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.tables import envelope, message
from tidelog.sources.lines import file_line_stream
from tidelog.sources.topics import log_table_stream
from tidelog.streaming import jobs
from tidelog.streaming.batches import read_per_batch, read_running, start_per_batch
from tidelog.streaming.ledger import consumer_folder, read_ledger
from tidelog.tables import TOPIC_LOG

NOW = {"availableNow": True}


def _text_file(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _run(query):
    query.awaitTermination()


def test_word_counts_per_file_and_running_with_restart(spark, scratch):
    src, per, run, ck1, ck2 = (f"{scratch}/{n}" for n in ("in", "per", "run", "ck1", "ck2"))
    _text_file(src, "a.txt", ["b a a", "", "A  a"])
    _text_file(src, "b.txt", ["a,b c ", "   "])
    _run(jobs.word_count_per_batch(file_line_stream(spark, src), per, ck1, trigger=NOW))
    _run(jobs.word_count_running(file_line_stream(spark, src), run, ck2, trigger=NOW))
    _text_file(src, "c.txt", ["a"])
    _run(jobs.word_count_running(file_line_stream(spark, src), run, ck2, trigger=NOW))
    per_rows = read_per_batch(spark, per)
    assert per_rows.select("batch_id").distinct().count() == 2
    by_file = {(os.path.basename(r["path"]), r["word"]): r["count"] for r in per_rows.collect()}
    assert by_file[("a.txt", "a")] == 3 and by_file[("a.txt", "")] == 2 and by_file[("a.txt", "A")] == 1
    assert by_file[("b.txt", "a,b")] == 1 and ("b.txt", " ") not in by_file
    total = {r["word"]: r["count"] for r in read_running(spark, run, ["word"]).collect()}
    assert total == {"a": 4, "b": 1, "": 2, "A": 1, "a,b": 1, "c": 1}


def test_running_state_has_few_parts(spark, scratch):
    src, run, ck = (f"{scratch}/{n}" for n in ("in", "run", "ck"))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    for n, name in ((60, "a.txt"), (6, "b.txt")):
        _text_file(src, name, [f"{i}" for i in range(40)])
        spark.conf.set("spark.sql.shuffle.partitions", n)
        try:
            _run(jobs.word_count_running(file_line_stream(spark, src), run, ck, trigger=NOW))
            assert spark.conf.get("spark.sql.shuffle.partitions") == str(n)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", before)
    parts = [name for name in os.listdir(f"{ck}/state/0") if name.isdigit()]
    assert len(parts) == 24
    assert {r["count"] for r in read_running(spark, run, ["word"]).collect()} == {2}


def test_failed_batch_is_rerun_and_overwrites(spark, scratch):
    src, out, ck = f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck"
    _text_file(src, "a.txt", ["x y"])
    _text_file(src, "b.txt", ["y"])
    attempts = {"n": 0}

    def flaky(result, batch_id):
        if batch_id == 1 and attempts["n"] == 0:
            attempts["n"] += 1
            raise RuntimeError("made-up failure after the batch output was written")

    def per_batch(batch, batch_id):
        return batch.groupBy("value").count()

    query = start_per_batch(file_line_stream(spark, src), per_batch, out, ck, trigger=NOW,
                            side_outputs=[flaky])
    with pytest.raises(Exception):
        query.awaitTermination()
    _run(start_per_batch(file_line_stream(spark, src), per_batch, out, ck, trigger=NOW, side_outputs=[flaky]))
    rows = read_per_batch(spark, out).collect()
    assert sorted(r["batch_id"] for r in rows) == [0, 1]
    attempts = spark.read.parquet(out).select("batch_id", "attempt").distinct()
    assert attempts.where("batch_id = 1").count() == 2  # the failed attempt is kept, not read
    assert sorted((r["value"], r["count"]) for r in rows) == [("x y", 1), ("y", 1)]


def _log_file(spark, folder, rows):
    spark.createDataFrame(rows, TOPIC_LOG).coalesce(1).write.mode("append").parquet(folder)


def test_resumable_consumer_records_ledger(spark, scratch):
    src, ledger, out, ck = (f"{scratch}/{n}" for n in ("log", "ledger", "out", "ck"))
    rows = [message("actions", p, o, envelope("u,w,2024-1-1 0:00"), "2024-01-01 00:00:00")
            for p in (0, 1) for o in range(5)]
    _log_file(spark, src, rows)
    ts = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame([("g", "actions", 0, 0, 3, 7, ts)],
                                   "group_id string, topic string, partition int, from_offset long, "
                                   "until_offset long, batch_id long, committed_at timestamp")
    stored = stored.selectExpr("*", "'elsewhere' AS checkpoint", "0L AS stream_batch")
    stored.drop("batch_id").write.parquet(f"{consumer_folder(ledger, 'g', 'actions')}/batch_id=7/attempt=00000000000000000001-00000000")
    log = spark.read.schema(TOPIC_LOG).parquet(src)
    _run(jobs.resumable_consumer(spark, log_table_stream(spark, src), log, ledger, "g", "actions", out, ck,
                                 trigger=NOW))
    got = sorted((r["partition"], r["offset"]) for r in read_per_batch(spark, out).collect())
    assert got == [(0, 3), (0, 4)] + [(1, o) for o in range(5)]
    entries = sorted((r["batch_id"], r["partition"], r["from_offset"], r["until_offset"])
                     for r in read_ledger(spark, ledger).collect())
    assert entries == [(7, 0, 0, 3), (8, 0, 3, 5), (8, 1, 0, 5)]


def test_city_store_later_batch_overwrites(spark, scratch):
    src, store, ck = f"{scratch}/log", f"{scratch}/store", f"{scratch}/ck"
    cells = spark.createDataFrame([("u1", "info", "city", "Oslo", 1)],
                                  "row_key string, family string, qualifier string, value string, version long")
    _log_file(spark, src, [message("actions", 0, 0, envelope("u1,w,2018-5-17 09:00"), "2018-05-17 09:00:01"),
                           message("actions", 0, 1, envelope("u1,w,2018-5-17 09:01"), "2018-05-17 09:01:01")])
    _run(jobs.city_activity_store(log_table_stream(spark, src), cells, store, ck, trigger=NOW))
    _log_file(spark, src, [message("actions", 0, 2, envelope("u1,w,2018-5-17 09:02"), "2018-05-17 09:02:01")])
    _run(jobs.city_activity_store(log_table_stream(spark, src), cells, store, ck, trigger=NOW))
    table = jobs.read_city_store(spark, store).collect()
    assert [(r["row_key"], r["value"]) for r in table] == [("2018-05-17 9:00 Oslo", "1")]


def test_watermark_drops_late_visits(spark, scratch):
    src, out, ck = f"{scratch}/log", f"{scratch}/out", f"{scratch}/ck"
    line = "v,1,{},p,c,ip,7"
    _log_file(spark, src, [message("visits", 0, 0, envelope(line.format("2026/3/2 10:00")), "2026-03-02 10:00:01")])
    _run(jobs.visit_count_watermarked(log_table_stream(spark, src), out, ck, trigger=NOW))
    _log_file(spark, src, [message("visits", 0, 1, envelope(line.format("2026/3/2 9:40")), "2026-03-02 10:00:06"),
                           message("visits", 0, 2, envelope(line.format("2026/3/2 9:55")), "2026-03-02 10:00:07")])
    _run(jobs.visit_count_watermarked(log_table_stream(spark, src), out, ck, trigger=NOW))
    _log_file(spark, src, [message("visits", 0, 3, envelope(line.format("2026/3/2 9:50")), "2026-03-02 10:00:11"),
                           message("visits", 0, 4, envelope(line.format("2026/3/2 9:49")), "2026-03-02 10:00:12")])
    _run(jobs.visit_count_watermarked(log_table_stream(spark, src), out, ck, trigger=NOW))
    got = sorted((r["bucket_start"].strftime("%H:%M"), r["count"])
                 for r in jobs.read_watermarked_counts(spark, out).collect())
    assert got == [("09:50", 1), ("09:55", 1), ("10:00", 1)]


def test_topic_visit_counts_publish_once_per_batch(spark, scratch):
    src, out, pub, ck = (f"{scratch}/{n}" for n in ("log", "out", "pub", "ck"))
    _log_file(spark, src, [message("visits", 0, 0, envelope("v,1,2026/3/2 10:00,p,c,ip,7"), "2026-03-02 10:00:01"),
                           message("visits", 0, 1, b"{}", "2026-03-02 10:00:02")])
    _run(jobs.visit_count_topic(log_table_stream(spark, src), out, ck, publish_dir=pub, trigger=NOW))
    values = sorted(r["value"] for r in read_per_batch(spark, pub).collect())
    assert values == ["(1,1)", "(2026/03/02 10:00,1)"]


def test_cell_change_stream_matches_batch_merge(spark, scratch):
    src, deltas, ck = f"{scratch}/in", f"{scratch}/deltas", f"{scratch}/ck"
    schema = "row_key string, family string, qualifier string, value string, version long, op string"
    base = spark.createDataFrame([("r1", "f", "a", "x", 2), ("r2", "f", "a", "y", 2)],
                                 "row_key string, family string, qualifier string, value string, version long")
    spark.createDataFrame([("r1", "f", "a", None, 3, "delete")], schema).write.mode("append").parquet(src)
    stream = lambda: spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(src)
    _run(jobs.apply_cell_changes(stream(), deltas, ck, trigger=NOW))
    spark.createDataFrame([("r1", "f", "a", "z", 1, "put"), ("r2", "f", "a", "w", 5, "put"),
                           ("r2", "f", "a", "w", 5, "put")], schema).write.mode("append").parquet(src)
    _run(jobs.apply_cell_changes(stream(), deltas, ck, trigger=NOW))
    store = sorted((r["row_key"], r["value"]) for r in jobs.read_cell_store(spark, base, deltas).collect())
    assert store == [("r2", "w")]


def test_late_report_stream_matches_batch(spark, scratch):
    from tidelog.plans import city
    src, out, ck = f"{scratch}/log", f"{scratch}/out", f"{scratch}/ck"
    first = [message("actions", 0, 0, envelope("1000000007,w,2026-3-2 10:00"), "2026-03-02 10:00:02"),
             message("actions", 0, 1, envelope("1000000007,r,2026-3-2 9:40"), "2026-03-02 10:00:03"),
             message("actions", 1, 0, b"not json", "2026-03-02 10:00:04")]
    second = [message("actions", 0, 2, envelope("1000000008,d,2026-3-2 10:01"), "2026-03-02 10:00:05"),
              message("actions", 1, 1, envelope("1000000009,l,2026-3-2 10:03"), "2026-03-02 10:02:00"),
              message("actions", 0, 3, envelope("1000000009,l,2026-3-2 9:44"), "2026-03-02 10:02:01")]
    _log_file(spark, src, first)
    _run(jobs.late_report_running(log_table_stream(spark, src), out, ck, trigger=NOW))
    _log_file(spark, src, second)
    _run(jobs.late_report_running(log_table_stream(spark, src), out, ck, trigger=NOW))
    keys = ["partition", "bucket_start"]
    got = sorted(tuple(r) for r in read_running(spark, out, keys).select(
        *keys, "messages", "late", "early", "max_delay_seconds").collect())
    whole = spark.read.parquet(src)
    want = sorted(tuple(r) for r in city.late_arrivals(whole).collect())
    assert got == want
    assert [(r[0], r[1].strftime("%H:%M"), r[2], r[3], r[4]) for r in got] == [
        (0, "09:40", 2, 2, 0), (0, "10:00", 2, 0, 1), (1, "10:00", 1, 0, 1)]


def test_dedup_stream_drops_redelivered_copies(spark, scratch):
    src, out, ck = f"{scratch}/log", f"{scratch}/out", f"{scratch}/ck"
    first = [message("actions", 0, 0, envelope("1,w,2026-3-2 10:00"), "2026-03-02 10:00:01"),
             message("actions", 0, 1, envelope("1,r,2026-3-2 10:00"), "2026-03-02 10:00:02")]
    # Offsets 2 and 3 repeat offset 0 in later batches, within the delay; the same
    # pair in partition 1 is not a copy.
    second = [message("actions", 0, 2, envelope("1,w,2026-3-2 10:00"), "2026-03-02 10:00:03"),
              message("actions", 1, 0, envelope("1,w,2026-3-2 10:00"), "2026-03-02 10:00:04")]
    third = [message("actions", 0, 3, envelope("1,w,2026-3-2 10:00"), "2026-03-02 10:03:00")]
    for rows in (first, second, third):
        _log_file(spark, src, rows)
        _run(jobs.dedup_messages(log_table_stream(spark, src), out, ck, trigger=NOW))
    got = sorted((r["partition"], r["offset"]) for r in read_per_batch(spark, out).collect())
    assert got == [(0, 0), (0, 1), (1, 0)]


def test_hotspot_stream_matches_batch(spark, scratch):
    from tidelog.plans import messages as message_plans
    src, out, ck = f"{scratch}/log", f"{scratch}/out", f"{scratch}/ck"
    first = [message("visits", 0, 0, b"{}", "2026-03-02 10:00:01"),
             message("visits", 1, 0, b"{}", "2026-03-02 10:10:00", key=None),
             message("actions", 0, 0, None, "2026-03-02 11:00:00")]
    second = [message("visits", 0, 1, b"{}", "2026-03-02 10:59:59"),
              message("visits", 0, 2, b"abc", "2026-03-02 11:00:00")]
    for rows in (first, second):
        _log_file(spark, src, rows)
        _run(jobs.hotspots_running(log_table_stream(spark, src), out, ck, trigger=NOW))
    cols = ["topic", "partition", "hour_start", "messages", "bytes", "share"]
    got = sorted(tuple(r) for r in jobs.read_hotspots(spark, out).select(*cols).collect())
    want = sorted(tuple(r) for r in message_plans.partition_hotspots(spark.read.parquet(src)).select(*cols).collect())
    assert got == want
    assert [(r[0], r[1], r[3]) for r in got] == [("actions", 0, 1), ("visits", 0, 2), ("visits", 0, 1), ("visits", 1, 1)]


def test_groups_share_a_ledger_and_keep_their_ids(spark, scratch):
    src, ledger = f"{scratch}/log", f"{scratch}/ledger"
    got = {}
    for start in range(3):  # made-up messages, two more per topic before every start
        _log_file(spark, src, [message(t, 0, 2 * start + o, envelope("u,w,2024-1-1 0:00"), "2024-01-01 00:00:00")
                               for t in ("actions", "visits") for o in (0, 1)])
        for group, topic in (("g1", "actions"), ("g2", "actions"), ("g1", "visits")):
            out = f"{scratch}/out-{group}-{topic}"
            log = spark.read.schema(TOPIC_LOG).parquet(src)
            _run(jobs.resumable_consumer(spark, log_table_stream(spark, src), log, ledger, group, topic, out,
                                         f"{out}-ck", trigger=NOW))
            got[group, topic] = sorted(r["offset"] for r in read_per_batch(spark, out).collect())
    assert all(offsets == list(range(6)) for offsets in got.values()) and len(got) == 3
    ids = read_ledger(spark, ledger).groupBy("group_id", "topic").agg(F.sort_array(F.collect_list("batch_id")).alias("b"))
    assert [r["b"] for r in ids.collect()] == [[0, 1, 2]] * 3


def test_city_store_keeps_the_latest_interval_and_counts_rejects(spark, scratch):
    src, store, ck, rejects = (f"{scratch}/{n}" for n in ("log", "store", "ck", "rejects"))
    cells = spark.createDataFrame([("u1", "info", "city", "Oslo", 1)],
                                  "row_key string, family string, qualifier string, value string, version long")
    times = ["09:01:01"] * 9 + ["09:01:31"] * 10
    rows = [message("actions", 0, i, envelope("u1,w,2018-5-17 09:01"), f"2018-05-17 {t}") for i, t in enumerate(times)]
    _log_file(spark, src, rows + [message("actions", 0, 99, "no envelope at all", "2018-05-17 09:01:31")])
    _run(jobs.city_activity_store(log_table_stream(spark, src), cells, store, ck, rejects_dir=rejects, trigger=NOW))
    assert [r["value"] for r in jobs.read_city_store(spark, store).collect()] == ["10"]
    assert [(r["status"], r["rejected"]) for r in read_per_batch(spark, rejects).collect()] == [("invalid", 1)]


def test_line_jobs_without_a_path(spark, scratch):
    spark.createDataFrame([("a,b,a",), ("t,u,2024/1/1 0:07,p,c,ip,item",)], "value string").write.parquet(f"{scratch}/in")
    stream = spark.readStream.schema("value string").parquet(f"{scratch}/in")
    _run(jobs.word_count_per_batch(stream, f"{scratch}/words", f"{scratch}/ck1", ",", trigger=NOW))
    _run(jobs.visit_count_per_batch(stream, f"{scratch}/visits", f"{scratch}/ck2", trigger=NOW))
    counts = {r["word"]: r["count"] for r in read_per_batch(spark, f"{scratch}/words").collect()}
    assert counts["a"] == 2 and counts["b"] == 1
    assert sum(r["count"] for r in read_per_batch(spark, f"{scratch}/visits").collect()) >= 1
