"""Structured Streaming entry points that read from Parquet file sources.

Each job keeps its checkpoint and tables in one ``store`` folder and resumes from the checkpoint when restarted
on the same store. Results do not depend on micro-batch boundaries, arrival order or restarts.
"""
