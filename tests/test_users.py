"""Sessions, merged offset ranges and late visits on small made-up cases."""

import datetime as dt

from tidelog.plans import consumers, users


def _at(minute):
    return dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)


def test_a_pause_of_thirty_minutes_keeps_a_session_open(spark):
    rows = [("u", _at(0), 2, 0), ("u", _at(30), 0, 1), ("u", _at(61), 1, 0), ("", _at(5), 0, 3)]
    minutes = spark.createDataFrame(rows, "user_id string, event_time timestamp, visits long, actions long")
    found = users.sessions(minutes).selectExpr(
        "user_id", "(unix_seconds(session_end) - unix_seconds(session_start)) div 60", "visits", "actions")
    assert sorted(map(tuple, found.collect())) == [("", 0, 0, 3), ("u", 0, 1, 0), ("u", 30, 2, 1)]


def test_ranges_merge_where_they_touch(spark):
    rows = [(0, 5, 1), (5, 9, 2), (9, None, 7), (11, 12, 3), (20, 18, 4), (30, None, 5), (0, 2, 6)]
    ledger = spark.createDataFrame([("g", "t", 0, *r, _at(r[2])) for r in rows],
                                   "group_id string, topic string, partition int, from_offset long, "
                                   "until_offset long, batch_id long, committed_at timestamp")
    found = consumers.merged_ranges(ledger).select("from_offset", "until_offset", "last_batch_id").collect()
    assert sorted(map(tuple, found)) == [(0, 9, 7), (11, 12, 3), (30, 30, 5)]
