"""keyfold: change-data-capture analytics on Spark.

Decode JSON change events from topics, keep the current state of keyed and
keyless tables, join several changing tables on a shared key and publish the
result as a snapshot, a per-event history or an upsert changelog, in batch
and in Structured Streaming.
"""
