"""The dashboard's time window: rows of the last minutes before a moment."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _micros(now) -> int:
    if isinstance(now, int):
        return now
    if isinstance(now, str):
        now = dt.datetime.fromisoformat(now.replace("Z", "+00:00"))
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return int(now.timestamp()) * 1_000_000 + now.microsecond


def latest_second(df: DataFrame, time_col: str = "created_at") -> int | None:
    """Epoch microseconds of the latest time, cut to whole seconds (one scalar)."""
    row = df.agg(F.max(F.unix_micros(F.date_trunc("second", F.col(time_col)))).alias("m")).first()
    return None if row is None else row["m"]


def recent_rows(df: DataFrame, now=None, minutes: int = 15, time_col: str = "created_at") -> DataFrame:
    """Rows whose time, cut to whole seconds, lies in ``[now - minutes, now]``.

    ``now`` is a datetime (naive means UTC), ISO text or epoch microseconds;
    by default the latest time in ``df``.  Null times are never kept.  The
    bounds compare epoch microseconds, so the session zone plays no part.
    """
    hi = latest_second(df, time_col) if now is None else _micros(now)
    if hi is None:
        return df.where(F.lit(False))
    lo = hi - int(minutes) * 60_000_000
    t = F.unix_micros(F.date_trunc("second", F.col(time_col)))
    return df.where(t.between(F.lit(lo), F.lit(hi)))
