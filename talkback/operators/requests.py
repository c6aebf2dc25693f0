"""Cleaning HTTP request events before they are published.

Works on bounded tables and on streams alike: every step is a filter or a
projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkback.functions.decode import parse_iso_time
from talkback.schemas import TRANSPORT_FIELDS


def keep_post_requests(events: DataFrame) -> DataFrame:
    """Rows whose ``http.method`` is exactly ``POST``; a missing method is dropped."""
    return events.where(F.col("http.method") == F.lit("POST"))


def drop_transport_fields(events: DataFrame, fields: tuple[str, ...] = TRANSPORT_FIELDS) -> DataFrame:
    """Remove the listener's transport metadata; other fields pass through."""
    return events.drop(*fields)


def stamp_ingest_time(events: DataFrame, overwrite: bool = True, received: str = "received_at", target: str = "created_at") -> DataFrame:
    """Replace the body's ``created_at`` with the receive time.

    With ``overwrite=False`` the body's time is kept when it parses as
    ISO-8601, falling back to the receive time.  The receive-time column is
    removed and ``created_at`` takes its place.
    """
    if overwrite or target not in events.columns:
        stamped = F.col(received)
    else:
        stamped = F.coalesce(parse_iso_time(F.col(target)), F.col(received))
    rest = [c for c in events.columns if c not in (received, target)]
    return events.select(stamped.alias(target), *rest)
