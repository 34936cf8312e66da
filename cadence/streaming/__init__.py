"""Structured Streaming versions of the loads and facts.

Every stream reads files as they land (``readStream`` with a file source and a
checkpoint), and hands each micro-batch to ``foreachBatch``, which writes the
batch's rows into its own ``batch_id`` partition of an append-only store.  A
batch that is replayed after a failure rewrites only its own partition, so
the result is exactly once; earlier batches are never touched.
"""
