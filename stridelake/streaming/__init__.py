"""Structured Streaming versions of the loads and monitors.

Every job reads its input as a stream, keeps what must be remembered across
micro-batches in Spark's state store (deduplication, per-key state), and
writes through a sink that is exactly-once across restarts: either Spark's
file sink, or ``foreachBatch`` into a versioned table that ignores a batch
it has already applied.  No job uses a watermark, because no row may be
dropped as late; state is kept per key (response, document, activity id),
whose number grows with the data but never with one key's history.
"""
