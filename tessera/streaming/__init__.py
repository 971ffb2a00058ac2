"""Structured Streaming versions of the candle, word count and landing jobs.

Streaming aggregations keep their state in Spark's state store and emit
updated rows each micro-batch (``update`` mode); a ``foreachBatch`` sink writes
them into a durable table as a partition named by the micro-batch id. A
replayed micro-batch after a failure has the same id and rewrites the same
partition, and the checkpoint records committed batches, so a stop and restart
neither loses nor double-applies input. Readers take the latest version of
each key.
"""
