"""Write small made-up input tables for tests."""

from __future__ import annotations

import datetime as dt
import json

from tidelog.tables import SCHEMAS


def lines(path: str, values: list[str]) -> list[tuple]:
    return [(path, i + 1, v) for i, v in enumerate(values)]


def envelope(payload) -> bytes:
    return json.dumps({"schema": {"type": "string"}, "payload": payload}).encode()


def message(topic: str, partition: int, offset: int, value, ts: str, key: str | None = "u") -> tuple:
    when = dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc)
    raw = value if value is None or isinstance(value, bytes) else value.encode()
    return (None if key is None else key.encode(), raw, topic, partition, offset, when, 1)


def write(spark, folder: str, **tables) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
