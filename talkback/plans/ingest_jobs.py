"""Jobs over recorded HTTP request events (bounded versions of the ingest stream)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talkback.operators.requests import drop_transport_fields, keep_post_requests, stamp_ingest_time
from talkback.plans.inputs import requests


def ingest_transform(events: DataFrame, overwrite: bool = True) -> DataFrame:
    """Keep POST requests, stamp the receive time as ``created_at`` and strip transport fields."""
    return drop_transport_fields(stamp_ingest_time(keep_post_requests(events), overwrite))


def keep_post_requests_job(spark: SparkSession, folder: str) -> DataFrame:
    """Request events whose method is exactly POST, all columns unchanged."""
    return keep_post_requests(requests(spark, folder))


KEEP_POST_REQUESTS_SQL = "SELECT * FROM ingest_requests WHERE http.method = 'POST'"


def stamp_ingest_time_job(spark: SparkSession, folder: str, overwrite: bool = True) -> DataFrame:
    """Request events with the receive time as ``created_at`` (or the body's time when kept and valid)."""
    return stamp_ingest_time(requests(spark, folder), overwrite)


STAMP_INGEST_TIME_SQL = """SELECT received_at AS created_at, event_version, http, url, user_agent, host, event,
    videoId, videoTitle, comment, message, tags FROM ingest_requests"""


def drop_transport_fields_job(spark: SparkSession, folder: str) -> DataFrame:
    """Request events without the listener's transport metadata."""
    return drop_transport_fields(requests(spark, folder))


DROP_TRANSPORT_FIELDS_SQL = "SELECT received_at, videoId, videoTitle, created_at, comment, message, tags FROM ingest_requests"

INGEST_COMMENT_REQUESTS_SQL = """SELECT received_at AS created_at, videoId, videoTitle, comment, message, tags
FROM ingest_requests WHERE http.method = 'POST'"""
