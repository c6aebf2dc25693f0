"""Named jobs over the comment tables, each a function of (spark, folder).

``folder`` holds the input tables as ``<name>.parquet``.  Every job pins the
session to UTC, reads whole tables and returns a DataFrame; streaming jobs
also run their stream to completion against checkpointed sinks under the
shared folder before returning.  Where plain SQL can state a job's result,
the job's module carries it as ``<NAME>_SQL`` (DuckDB dialect, tables as
views under their names) for cross-checking.
"""
