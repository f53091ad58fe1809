"""Streaming versions of the daily job, on Structured Streaming.

Sources are any streaming DataFrame with the raw log schema (files, Kafka,
...). Sinks are exactly-once: file sinks keep their own commit log, and
``foreachBatch`` sinks write every output keyed by the micro-batch id with
dynamic partition overwrite, so a batch replayed after a restart rewrites the
same partitions instead of adding rows.
"""
