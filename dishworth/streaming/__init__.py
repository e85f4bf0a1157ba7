"""Structured Streaming jobs that incrementally process new files in the input tables.

Each job processes all available data, then writes and returns its results. Rerunning it with the
same `output_dir`, on a schedule or after a crash, resumes from its checkpoint. Late rows are never
dropped, so there are no watermarks, and state is stored in RocksDB.
"""
