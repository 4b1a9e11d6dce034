"""Runnable jobs: each takes (spark, data_dir) and returns its result DataFrame.

`data_dir` holds the input tables as `<name>.parquet`.  Jobs that persist
results write under the session's shared folder (see `cairn.sources.shared_dir`).
"""
