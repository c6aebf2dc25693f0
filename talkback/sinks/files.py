"""Line-oriented file sinks for streams.

Spark's file sink records each committed batch in the output folder's
metadata log, so with a checkpoint a restart neither loses nor repeats a
line, and readers of the folder see only committed files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def _start(df: DataFrame, fmt: str, path: str, checkpoint: str, available_now: bool, name: str | None) -> StreamingQuery:
    writer = df.writeStream.format(fmt).option("path", path).option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def write_json_lines(df: DataFrame, path: str, checkpoint: str, available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Append each row as one JSON object per line; null fields are omitted."""
    return _start(df, "json", path, checkpoint, available_now, name)


def write_text_lines(df: DataFrame, path: str, checkpoint: str, column: str = "line", available_now: bool = False, name: str | None = None) -> StreamingQuery:
    """Append the string column ``column`` as text lines."""
    return _start(df.select(df[column].alias("value")), "text", path, checkpoint, available_now, name)
