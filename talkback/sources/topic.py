"""Message topics, live or replayed.

A topic source is either ``kafka://host:port[,host:port]`` or a folder (or
single Parquet file) of rows in the Kafka source's layout: key, value,
topic, partition, offset, timestamp, timestampType.  Both give the same
columns, so decoding and scoring never depend on where messages come from.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback import schemas
from talkback.session import _fs_path, path_exists

KAFKA = "kafka://"


def topic_folder(source: str, topic: str) -> str:
    """Where a folder of several topics keeps this one."""
    return f"{source}/topic={topic}"


def _split(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """Folder to stream and an optional file-name glob for a single file."""
    fs, p = _fs_path(spark, source)
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return os.path.dirname(source.rstrip("/")), os.path.basename(source.rstrip("/"))
    return source, None


def read_topic(
    spark: SparkSession,
    source: str,
    topic: str,
    starting: str = "latest",
    max_offsets_per_trigger: int | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to one topic as a stream.

    From Kafka, ``starting`` picks the first offsets read on a fresh
    checkpoint; a checkpoint always resumes where it stopped.  A folder topic
    is read file by file from its first file.
    """
    if source.startswith(KAFKA):
        reader = (
            spark.readStream.format("kafka")
            .option("kafka.bootstrap.servers", source[len(KAFKA):])
            .option("subscribe", topic)
            .option("startingOffsets", starting)
        )
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
        return reader.load()
    own = topic_folder(source, topic)
    folder, glob = (own, None) if path_exists(spark, own) else _split(spark, source)
    reader = spark.readStream.schema(schemas.TOPIC_ROW)
    if folder == own:  # its batches' folders may all be yet to come
        reader = reader.option("recursiveFileLookup", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(folder).where(F.col("topic") == topic).select(*schemas.TOPIC_ROW.fieldNames())


def replay_topic(spark: SparkSession, source: str, topic: str) -> DataFrame:
    """Read a topic from its earliest offset as a bounded table (for backfills).

    The topic filter reaches the Parquet scan as a pushed predicate.
    """
    if source.startswith(KAFKA):
        return (
            spark.read.format("kafka")
            .option("kafka.bootstrap.servers", source[len(KAFKA):])
            .option("subscribe", topic)
            .option("startingOffsets", "earliest")
            .option("endingOffsets", "latest")
            .load()
        )
    rows = spark.read.schema(schemas.TOPIC_ROW).parquet(source).where(F.col("topic") == topic)
    return rows.select(*schemas.TOPIC_ROW.fieldNames())
