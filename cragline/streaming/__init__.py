"""Structured Streaming versions of the loads and running counters.

Every job reads an export as a file stream (new Parquet files arriving in
read order), keeps its progress in a checkpoint folder, and writes through
``foreachBatch`` into batch folders keyed by the micro-batch id, so a batch
replayed after a failure never adds a row twice.
"""
