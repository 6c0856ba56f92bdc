"""Structured Streaming jobs over arriving ticket and intake files.

Each job reads Parquet files as they land in a folder, keeps its state in a
checkpoint folder, and writes its result table from ``foreachBatch`` in a way that a
replayed micro-batch rewrites rather than duplicates. ``run_available`` drives a job
over the files present now and stops, which is how batch callers and tests use them.
"""
