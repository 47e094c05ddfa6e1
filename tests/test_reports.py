"""Client bursts, text search, shared audiences, forecasts and stored joins."""

import datetime as dt
import itertools
import random

import pytest

from tests.oracle import diff
from tidelog.plans import clients, hr
from tidelog.plans.messages import VISITS, topic_log
from tidelog.sources import text_index


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_whole_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert diff(clients.client_bursts(spark, tables), tables, clients.CLIENT_BURSTS_SQL) is None
    assert diff(clients.log_search(spark, tables), tables, clients.LOG_SEARCH_SQL) is None


def test_search_reads_only_blocks_that_may_match(spark, scratch, monkeypatch):
    monkeypatch.setattr(text_index, "BLOCK_LINES", 8)
    rows = [(f"f{i % 3}", i, f"line {i} é{'needle %_' if i == 70 else ''} end {i * 7919 % 997}") for i in range(200)] + [("f9", 1, None), ("f9", 2, "")]
    text_index.add_lines(spark, scratch, spark.createDataFrame(rows, "path string, line_no long, value string"))
    assert text_index.candidate_blocks(spark, scratch, "needle").count() == 1
    for text in ("needle %_", "é", "é end", " 99", "", "absent", "ine 7"):
        found = sorted((r["path"], r["line_no"], r["position"]) for r in text_index.search_lines(spark, scratch, text).collect())
        assert found == sorted((p, n, v.index(text) + 1) for p, n, v in rows if v is not None and text in v), text


def test_stored_tables_join_without_a_shuffle(spark, sf001):
    names = [f"{n}_{random.randrange(10 ** 9)}" for n in ("staff", "departments")]
    hr.store_roster_inputs(spark, sf001, *names, buckets=4)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for large tables
    try:
        joined = hr.roster(*map(spark.table, names))
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        assert joined.count() == hr.employee_roster(spark, sf001).count()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        for name in names:
            spark.sql(f"DROP TABLE {name}")
