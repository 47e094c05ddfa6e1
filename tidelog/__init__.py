"""tidelog: log and event analytics on Spark.

Turns delimited text lines, access logs and JSON-enveloped topic messages into
typed DataFrames; joins, enriches, sorts and aggregates them by key or by
five-minute event-time bucket; maintains keyed cell tables; tracks consumer
offsets; and runs the same transformations as batch jobs or as Structured
Streaming queries with checkpoints.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
