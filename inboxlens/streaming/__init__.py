"""Structured Streaming versions of the activity reports.

Activity arrives as Parquet files in arrival order, which is not time order:
rows can land months after their action.  No report drops late rows, so no
watermark is set and the stateful operators keep one state entry per key for
the life of the query (use the RocksDB state store for large state).

Each report runs as a streaming query whose progress lives in a checkpoint
folder; results go to a changelog table written once per micro-batch under
``batch=<id>``.  A restarted query replays at most the unfinished batch, and
rewriting that batch's folder is idempotent, so a stop at any point neither
loses nor double counts rows.  Reading a report takes the newest row per key.
"""
