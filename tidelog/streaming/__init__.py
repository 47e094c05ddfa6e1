"""Structured Streaming runners.

Every runner writes through ``foreachBatch`` into one folder per micro-batch,
``<sink>/batch_id=<n>``, replaced when the batch runs again. Together with a
checkpoint (source offsets and aggregation state) this makes a restarted query
neither lose nor double-count a batch: Spark re-runs an unfinished batch with
the same input and state, and its output replaces the partial one.
"""
