"""Saved video-API responses, read with declared nested schemas.

Responses are stored one per row (JSON lines or Parquet), each tagged with
the request's parameters: the region of a chart request and the video of a
comment-thread request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talkback import schemas


def _read(spark: SparkSession, path: str, schema, fmt: str | None) -> DataFrame:
    fmt = fmt or ("json" if path.rstrip("/").endswith((".json", ".jsonl")) else "parquet")
    return spark.read.schema(schema).format(fmt).load(path)


def read_chart_responses(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Saved trending-chart responses, one row per region of a crawl."""
    return _read(spark, path, schemas.CHART_RESPONSE, fmt)


def read_thread_responses(spark: SparkSession, path: str, fmt: str | None = None) -> DataFrame:
    """Saved comment-thread responses and error bodies, one row per fetch."""
    return _read(spark, path, schemas.THREAD_RESPONSE, fmt)
