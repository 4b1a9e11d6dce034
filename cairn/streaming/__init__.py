"""Structured Streaming jobs: file streams of pings, emergencies and scoring requests.

Every job reads a folder of arriving Parquet files, keeps its progress in a
checkpoint, and writes with key-based upserts inside `foreachBatch` (or the
exactly-once file sink), so a batch replayed after a failure or restart adds
nothing.
"""
