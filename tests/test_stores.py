"""Stored tables that change in place: only what changes is written, all at once."""

import pytest
from pyspark.sql import functions as F

from tests.oracle import diff
from tidelog.operators.keyed import apply_changes
from tidelog.plans import keyed_store
from tidelog.sources import cell_store, commits
from tidelog.tables import read_table

CELLS = "row_key string, family string, qualifier string, value string, version long"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_refresh_reports_each_day(spark, odd_dir):
    assert diff(keyed_store.cell_store_refresh(spark, odd_dir), odd_dir, keyed_store.CELL_STORE_REFRESH_SQL) is None


def test_store_after_all_changes_in_any_order(spark, scratch, odd_dir):
    cells, changes = (read_table(spark, odd_dir, t) for t in ("cells", "cell_changes"))
    cell_store.create_store(spark, scratch, cells, buckets=8)
    for part in (2, 0, 1):
        cell_store.apply_to_store(spark, scratch, changes.where(F.col("version") % 3 == part))
    assert rows(cell_store.read_store(spark, scratch)) == rows(apply_changes(cells, changes))


def test_few_changes_leave_other_buckets(spark, scratch):
    cells = spark.createDataFrame([(f"u{i}", "info", "city", "Oslo", 2) for i in range(100)], CELLS)
    cell_store.create_store(spark, scratch, cells, buckets=16)
    before = commits.current(spark, scratch)
    changes = spark.createDataFrame([("u5", "info", "city", "Rome", 3, "put"), ("u5", "info", "age", "9", 3, "put"),
                                     ("u5", "info", "city", "old", 1, "put"), ("u7", "info", "city", None, 5, "delete")], CELLS + ", op string")
    assert cell_store.apply_to_store(spark, scratch, changes) == {"added": 1, "removed": 1, "replaced": 1, "total": 100}
    after = commits.current(spark, scratch)
    assert 1 <= sum(after[k] != before[k] for k in before) <= 2
    assert cell_store.apply_to_store(spark, scratch, changes) == {"added": 0, "removed": 0, "replaced": 0, "total": 100}
    assert commits.current(spark, scratch) == after and len(commits.folder_names(spark, f"{scratch}/data")) == 2
    late = changes.where("op = 'delete'").selectExpr("row_key", "family", "qualifier", "'late' AS value", "4L AS version", "'put' AS op")
    assert cell_store.apply_to_store(spark, scratch, late)["added"] == 0


def test_lookup_reads_only_the_buckets_of_its_keys(spark, scratch):
    cells = spark.createDataFrame([(f"u{i}", "info", "city", f"c{i}", 2) for i in range(200)], CELLS)
    cell_store.create_store(spark, scratch, cells, buckets=32)
    keys = spark.createDataFrame([("u3",), ("u150",), ("nobody",), ("u3",)], "row_key string")
    assert rows(cell_store.lookup_in_store(spark, scratch, keys, "info", "city")) == [("nobody", None), ("u150", "c150"), ("u3", "c3")]
    assert 1 <= len(cell_store.read_store(spark, scratch, keys).inputFiles()) <= 3


def test_unfinished_commit_is_not_seen(spark, scratch):
    commits.publish(spark, scratch, [commits.Entry("t", "a", "data/1"), commits.Entry("t", "b", "data/2")])
    state = commits.current(spark, scratch)
    spark.range(1).write.json(f"{scratch}/commits/000000000001")
    import os
    os.remove(f"{scratch}/commits/000000000001/_SUCCESS")  # as if the writer had been lost before the end
    assert commits.current(spark, scratch) == state
    commits.publish(spark, scratch, [commits.Entry("t", "b", "data/3")])
    assert {k[1]: e.folder for k, e in commits.current(spark, scratch).items()} == {"a": "data/1", "b": "data/3"}


def test_store_is_created_once(spark, scratch):
    empty = spark.createDataFrame([], CELLS)
    cell_store.create_store(spark, scratch, empty)
    assert cell_store.read_store(spark, scratch).count() == 0
    with pytest.raises(ValueError):
        cell_store.create_store(spark, scratch, empty)
    one = spark.createDataFrame([("a", "f", "q", "v", 1, "put")], CELLS + ", op string")
    assert cell_store.apply_to_store(spark, scratch, one)["total"] == 1
