"""City activity from two streams: moves, late changes and restarts."""

from tests.tables import envelope, message
from tidelog.sources.topics import log_table_stream
from tidelog.streaming.jobs import city_activity_running, read_city_running
from tidelog.streaming.live_city import city_activity_live, read_live_city
from tidelog.tables import CELL_CHANGES, CELLS, TOPIC_LOG

HOUR = 1_704_067_200_000  # 2024-01-01 00:00 UTC


def test_moves_late_changes_and_restarts(spark, scratch):
    def put(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")

    def act(offset, user, minute):
        return message("actions", 0, offset, envelope(f"{user},w,2024-1-1 0:0{minute}"), f"2024-01-01 00:0{minute}:00")

    def run():
        cells = spark.readStream.schema(CELLS).parquet(f"{scratch}/cells")
        changes = spark.readStream.schema(CELL_CHANGES).parquet(f"{scratch}/changes")
        city_activity_live(log_table_stream(spark, f"{scratch}/log", 99), cells, changes, f"{scratch}/out", f"{scratch}/ckpt",
                           parts=2, trigger={"availableNow": True}).awaitTermination()
        return {r["city"]: r["count"] for r in read_live_city(spark, f"{scratch}/out").collect()}

    put("cells", [("u", "info", "city", "Oslo", HOUR), ("u", "info", "name", "x", HOUR)], CELLS)
    put("changes", [("u", "info", "city", "Rome", HOUR + 120_000, "put")], CELL_CHANGES)
    put("log", [act(1, "u", 1), act(2, "u", 1), act(3, "u", 3), act(4, "nobody", 3), message("actions", 0, 5, b"{}", "2024-01-01 00:01:00")], TOPIC_LOG)
    assert run() == {"Oslo": 2, "Rome": 1, None: 1}  # counted under both cities
    # a change that comes late, another for the version of a stored cell, and more actions
    put("changes", [("u", "info", "city", "Bonn", HOUR + 150_000, "put"), ("u", "info", "city", None, HOUR, "delete")], CELL_CHANGES)
    put("log", [act(6, "u", 4), act(7, "u", 2)], TOPIC_LOG)
    assert run() == {"Rome": 1, "Bonn": 2, None: 3}
    assert run() == {"Rome": 1, "Bonn": 2, None: 3}


def test_messages_are_parsed_once_and_need_no_offset(spark, scratch, capsys):
    spark.createDataFrame([("u", "info", "city", "Oslo", HOUR)], CELLS).write.parquet(f"{scratch}/cells")
    spark.createDataFrame([], CELL_CHANGES).write.parquet(f"{scratch}/changes")
    log = [message("actions", 0, None, envelope("u,w,2024-1-1 0:01"), "2024-01-01 00:01:00")]
    spark.createDataFrame(log, TOPIC_LOG).write.parquet(f"{scratch}/log")
    query = city_activity_live(
        log_table_stream(spark, f"{scratch}/log", 99), spark.readStream.schema(CELLS).parquet(f"{scratch}/cells"),
        spark.readStream.schema(CELL_CHANGES).parquet(f"{scratch}/changes"), f"{scratch}/out", f"{scratch}/ckpt",
        trigger={"availableNow": True})
    query.awaitTermination()
    assert [(r["city"], r["count"]) for r in read_live_city(spark, f"{scratch}/out").collect()] == [("Oslo", 1)]
    query.explain()
    assert capsys.readouterr().out.count("from_json(") == 1


def test_running_counts_send_no_users_through_the_driver(spark, scratch, capsys):
    cells = spark.createDataFrame([("u", "info", "city", "Oslo", HOUR)], CELLS)
    log = [message("actions", 0, 1, envelope("u,w,2024-1-1 0:01"), "2024-01-01 00:01:00")]
    spark.createDataFrame(log, TOPIC_LOG).write.parquet(f"{scratch}/log")
    query = city_activity_running(log_table_stream(spark, f"{scratch}/log"), cells, f"{scratch}/out", f"{scratch}/ckpt",
                                  trigger={"availableNow": True})
    query.awaitTermination()
    assert [(r["city"], r["count"]) for r in read_city_running(spark, f"{scratch}/out").collect()] == [("Oslo", 1)]
    query.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan
