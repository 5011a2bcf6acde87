"""Structured Streaming loads of the activity log.

Each function takes a streaming DataFrame of log rows (the log feed's
schema, for example ``spark.readStream.schema(LOG_FEED).parquet(folder)``),
starts a query whose progress is kept in ``checkpoint``, and writes to an
output folder through ``foreachBatch``.  A micro-batch replayed after a
failure changes nothing twice: fact and quarantine rows go to a folder named
by the batch id, which a replay overwrites, and the users and hourly tables
are upserts of the state store's current values into the partitions the
batch touches, which a replay repeats with the same values.  No watermark is
set: late rows of any lateness are counted in their own window.
"""

__all__ = [
]
