"""Running a streaming query to the end of its available input."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery


def run_until_done(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Wait for an ``availableNow`` query to finish; re-raise its failure."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"stream {query.name or query.id} did not finish in {timeout_seconds}s")
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")
    return query
