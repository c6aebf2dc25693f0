"""Publishing messages to a topic.

Targets are ``kafka://host:port`` (Spark's Kafka sink, one message per row,
no key) or a folder.  A folder topic stores rows in the Kafka source's
layout, one sub-folder per topic and micro-batch, so several topics can
share a folder and readers of one topic skip the others' folders.  A batch
is written aside and appears by one renaming, and a batch that is there is
never written again, so a retry repeats no message, not even to a stream that
has read the batch already.  Offsets are ``batch_id * 2^33 + row index`` within a writer
partition, which keeps ``(partition, offset)`` unique and increasing for
the single stream that produces a topic into a folder (several producers
of one topic need Kafka).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from talkback.session import path_exists, publish_dir, run_only
from talkback.sources.topic import KAFKA, topic_folder

ROW_BITS = 33


def triggered(writer: DataStreamWriter, available_now: bool, every: str | None = None) -> DataStreamWriter:
    """``writer`` set to end with its input, or else to start a batch ``every`` so often."""
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=every) if every else writer


def topic_rows(df: DataFrame, topic: str, batch_id: int) -> DataFrame:
    """Rows with a ``value`` column in the topic layout of a folder topic."""
    mono = F.monotonically_increasing_id()
    return df.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.spark_partition_id().alias("partition"),
        (F.lit(batch_id).cast("bigint") * F.lit(1 << ROW_BITS) + (mono.bitwiseAND(F.lit((1 << ROW_BITS) - 1)))).alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )


def write_topic_batch(df: DataFrame, target: str, topic: str, batch_id: int) -> None:
    """Publish one bounded batch of ``value`` rows."""
    if target.startswith(KAFKA):
        (
            df.select(F.col("value").cast("binary").alias("value"))
            .write.format("kafka")
            .option("kafka.bootstrap.servers", target[len(KAFKA):])
            .option("topic", topic)
            .save()
        )
        return
    place = f"{topic_folder(target, topic)}/batch={int(batch_id)}"
    if path_exists(df.sparkSession, place):
        run_only(df)
        return
    aside = f"{target}/_writing/{uuid.uuid4().hex}"
    topic_rows(df, topic, batch_id).write.parquet(aside)
    publish_dir(df.sparkSession, aside, place)


def write_topic(
    df: DataFrame, target: str, topic: str, checkpoint: str, available_now: bool = False, name: str | None = None, every: str | None = None
) -> StreamingQuery:
    """Publish each row's ``value`` (JSON text) as one message without a key.

    ``every`` is the trigger interval, by default as fast as batches come.
    """
    if target.startswith(KAFKA):
        writer = (
            df.select(F.col("value").cast("binary").alias("value"))
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", target[len(KAFKA):])
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
        )
    else:
        writer = df.select("value").writeStream.foreachBatch(lambda batch, bid: write_topic_batch(batch, target, topic, bid)).option(
            "checkpointLocation", checkpoint
        )
    if name:
        writer = writer.queryName(name)
    return triggered(writer, available_now, every).start()
