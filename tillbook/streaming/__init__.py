"""Structured Streaming jobs for incremental warehouse processing.

State must never expire: an order line can arrive months after its order, and IDs are retained indefinitely.
It is therefore kept in Parquet tables rather than state stores, so that it can grow as large as the warehouse
and skewed keys can be split across tasks. Each job is an idempotent ``foreachBatch`` function: reprocessing
a micro-batch produces the same tables. Batch IDs are only meaningful within one checkpoint, so a job
rejects tables written by a stream with a different checkpoint.
"""
