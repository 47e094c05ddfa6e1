"""Jobs that go on from stored results: nothing is counted twice or seen by halves."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import diff
from tests.tables import envelope, message
from tidelog.plans import hourly_load, visit_totals
from tidelog.sources import commits, log_files
from tidelog.streaming.batches import merge_batches, newest_rows, read_running, read_totals, summed_rows, write_batch
from tidelog.tables import TOPIC_LOG


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_whole_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert diff(visit_totals.visit_totals_refresh(spark, tables), tables, visit_totals.VISIT_TOTALS_REFRESH_SQL) is None
    assert diff(hourly_load.topic_table_load(spark, tables), tables, hourly_load.TOPIC_TABLE_LOAD_SQL) is None


def visit(partition, offset, minute, hour=0):
    line = f"v,a,2024/1/1 {hour}:{minute:02d},p,c,1.2.3.4,i"
    return message("visits", partition, offset, envelope(line), f"2024-01-01 {hour:02d}:{minute:02d}:30")


def append(spark, folder, rows):
    spark.createDataFrame(rows, TOPIC_LOG).coalesce(1).write.mode("append").parquet(folder)
    return spark.read.schema(TOPIC_LOG).parquet(folder)


def test_totals_count_each_message_once(spark, scratch, monkeypatch):
    root, folder = f"{scratch}/totals", f"{scratch}/log"

    def refresh(log):
        return sorted((r["bucket_start"].minute, r["stored"], r["added"])
                      for r in visit_totals.refresh_visit_totals(spark, root, log).collect())

    log = append(spark, folder, [visit(0, 1, 1), visit(0, 2, 7), visit(1, 5, 2), message("visits", 1, 6, b"{}", "2024-01-01 00:01:00")])
    assert refresh(log) == [(0, 0, 2), (5, 0, 1)]
    assert refresh(log) == []
    log = append(spark, folder, [visit(0, 3, 3), visit(1, 7, 11)])
    with monkeypatch.context() as failing:
        failing.setattr(visit_totals, "publish", lambda *_: 1 / 0)  # lost before the commit
        with pytest.raises(ZeroDivisionError):
            refresh(log)
    assert refresh(log) == [(0, 2, 1), (10, 0, 1)]
    assert visit_totals.read_visit_totals(spark, root).agg(F.sum("visits")).first()[0] == 5


def test_read_files_are_not_opened_again(spark, scratch):
    for first in (0, 10, 20):
        log = append(spark, f"{scratch}/log", [visit(p, first + i, i) for p in (0, 1) for i in range(10)])
    index = log_files.update_index(spark, f"{scratch}/index", log)
    unread = log_files.read_unread(spark, index, "visits", {0: 25, 1: 18})
    assert len(unread.inputFiles()) == 2
    assert sorted((r["partition"], r["offset"]) for r in unread.collect()) == [(0, o) for o in range(25, 30)] + [(1, o) for o in range(18, 30)]
    assert log_files.read_unread(spark, index, "visits", {0: 30, 1: 30}).count() == 0
    assert log_files.read_unread(spark, index, "visits", {0: 30}).count() == 30  # an unnamed partition is unread


def test_hours_appear_in_all_tables_or_none(spark, scratch, monkeypatch):
    root, folder = f"{scratch}/tables", f"{scratch}/log"
    log = append(spark, folder, [visit(0, 1, 1), visit(0, 2, 7), message("actions", 0, 1, envelope("u,w,2024-1-1 0:09"), "2024-01-01 00:09:00"),
                                 message("access", 0, 1, envelope("2024-01-01 00:09 - 10.0.0.1 /a 12ms - 5"), "2024-01-01 00:09:00"),
                                 message("actions", 0, 2, b"short", "2024-01-01 00:10:00")])
    with monkeypatch.context() as failing:
        failing.setattr(hourly_load, "publish", lambda *_: 1 / 0)  # lost when all files were written
        with pytest.raises(ZeroDivisionError):
            hourly_load.load_hours(spark, root, log)
    assert all(hourly_load.loaded_table(spark, root, t).count() == 0 for t in hourly_load.COLUMNS)
    assert {(r["target"], r["messages"]) for r in hourly_load.load_hours(spark, root, log).collect()} == {
        ("visits", 2), ("actions", 1), ("access", 1), ("rejects", 1)}
    state = commits.current(spark, root)
    assert hourly_load.load_hours(spark, root, log).count() == 0 and commits.current(spark, root) == state
    log = append(spark, folder, [visit(0, 3, 1, hour=1)])
    assert hourly_load.load_hours(spark, root, log).count() == 1
    visits = hourly_load.loaded_table(spark, root, "visits").orderBy("offset").collect()
    assert [(r["offset"], r["visitor"], r["event_time"].minute, r["ip"]) for r in visits] == [
        (1, "v", 1, "1.2.3.4"), (2, "v", 7, "1.2.3.4"), (3, "v", 1, "1.2.3.4")]
    assert [tuple(r)[4:] for r in hourly_load.loaded_table(spark, root, "access").collect()] == [("10.0.0.1", "/a", 12)]
    assert [tuple(r)[4:] for r in hourly_load.loaded_table(spark, root, "rejects").collect()] == [("short", b"short")]


def test_merged_batches_give_the_same_results(spark, scratch, monkeypatch):
    def batches(numbers):
        for n in numbers:
            write_batch(spark.createDataFrame([("a", n), (f"k{n}", 1)], "k string, n long").coalesce(1), scratch, n)

    def state():
        return (sorted(map(tuple, read_running(spark, scratch, ["k"]).collect())),
                sorted(map(tuple, read_totals(spark, scratch, ["k"], "n").collect())))

    batches(range(6))
    write_batch(spark.createDataFrame([("a", 4)], "k string, n long"), scratch, 4)  # batch 4 ran again
    before = state()
    with pytest.raises(ZeroDivisionError):
        merge_batches(spark, scratch, 5, lambda rows: 1 / 0)
    assert state() == before
    merge_batches(spark, scratch, 5, lambda rows: newest_rows(rows, ["k"]))
    assert state()[0] == before[0]
    assert len({f.rsplit("/", 3)[1] for f in read_running(spark, scratch, ["k"]).inputFiles()}) == 2
    merge_batches(spark, scratch, 6, lambda rows: newest_rows(rows, ["k"]))
    batches([6])
    assert ("a", 6) in state()[0] and len(state()[0]) == 7


def test_merged_sums(spark, scratch):
    for n in range(4):
        write_batch(spark.createDataFrame([("a", n), ("b", -1)], "k string, n long"), scratch, n)
        if n == 2:
            merge_batches(spark, scratch, 2, lambda rows: summed_rows(rows, ["k"], "n"))
    assert sorted(map(tuple, read_totals(spark, scratch, ["k"], "n").collect())) == [("a", 6), ("b", -4)]
