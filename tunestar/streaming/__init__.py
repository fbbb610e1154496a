"""Structured Streaming versions of the event jobs.

Sources are file streams of Parquet (or any format Spark streams) with fixed schemas.
State lives in the query's checkpoint, so a stopped job resumes where it left off, and
sinks are written per micro-batch into their own folder with overwrite, which makes a
replayed batch after a failure idempotent.
"""
