"""Structured Streaming jobs over arriving log and user rows.

Each job reads a folder of Parquet files as a stream, keeps its progress in
a checkpoint folder on shared storage and writes exactly once: a stopped
job restarted with the same checkpoint resumes from the last committed
micro-batch, with no row lost or written twice.
"""
