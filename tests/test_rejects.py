"""Rejected lines and messages: what counts as one, and where they are kept."""

import pytest

from tests.tables import envelope, lines, message, write
from tidelog.cli import write_job
from tidelog.functions.envelope import unwrap_envelope
from tidelog.functions.text import split_fields, strict_int
from tidelog.functions.times import minute_shape
from pyspark.sql import functions as F


@pytest.mark.parametrize("job, table, bad, good", [
    ("staff_table_load", "staff_lines", "1,Ann", "1,Ann,F,d1"),
    ("dept_table_load", "dept_lines", "d1", "d1,Sales,Oslo"),
    ("people_table_load", "people_lines", "Ann|Berg|n/a", "Ann|Berg|30"),
    ("visit_load", "visit_lines", "t,u,2024/13/1 0:00,p,c,ip,item", "t,u,2024/1/1 0:00,p,c,ip,item"),
    ("access_log_load", "access_lines", "2024-01-01 00:00 - 1.2.3.4", "2024-01-01 00:00 - 1.2.3.4 /a 5ms - 10"),
])
def test_quarantine_holds_the_rejected_lines(spark, scratch, job, table, bad, good):
    tables = write(spark, f"{scratch}/in", **{table: lines("f", [good, bad])})
    write_job(spark, job, tables, f"{scratch}/out", f"{scratch}/bad")
    row, = spark.read.parquet(f"{scratch}/bad").collect()
    assert (row["path"], row["line_no"], row["value"]) == ("f", 2, bad) and row["status"] != "ok"


def test_quarantine_holds_the_rejected_messages(spark, scratch):
    rows = [message("actions", 0, 0, envelope("u,w,2024-1-1 0:00"), "2024-01-01 00:00:00"),
            message("actions", 0, 1, "not an envelope", "2024-01-01 00:00:00"),
            message("visits", 0, 1, "of another topic", "2024-01-01 00:00:00")]
    write_job(spark, "action_load", write(spark, f"{scratch}/in", topic_log=rows), f"{scratch}/out", f"{scratch}/bad")
    row, = spark.read.parquet(f"{scratch}/bad").collect()
    assert (row["offset"], bytes(row["value"]), row["status"]) == (1, b"not an envelope", "invalid")


@pytest.mark.parametrize("text, status", [
    ('{"payload":"abc"}', "ok"), (' {"payload" : "abc"} ', "ok"), ('{"payload":"abc"}xyz', "invalid"),
    ('{"payload":"abc"}{"payload":"d"}', "invalid"), ('{"payload":"abc"},{"payload":"d"}', "invalid"),
    ("{'payload':'abc'}", "invalid"), ('{"payload":"abc","n":NaN}', "invalid"), ('["payload","abc"]', "invalid"),
])
def test_an_envelope_is_one_json_object(spark, text, status):
    row = unwrap_envelope(spark.createDataFrame([(text,)], "value string")).first()
    assert row["envelope_status"] == status and row["payload"] == ("abc" if status == "ok" else None)


@pytest.mark.parametrize("end", ["\r", "\n"])
def test_a_line_ending_is_part_of_the_text(spark, end):
    df = spark.createDataFrame([("30" + end, "2024-1-1 0:00" + end, "a,b,," + end)], "i string, t string, f string")
    row = df.select(strict_int(F.col("i")).alias("i"), F.col("t").rlike(minute_shape("-")).alias("t"),
                    split_fields("f", ",").alias("f")).first()
    assert (row["i"], row["t"], row["f"]) == (None, False, ["a", "b", "", end])
