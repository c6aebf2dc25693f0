"""The streaming jobs.

* ingest: request events -> POST only -> receive time as ``created_at`` ->
  transport fields removed -> JSON messages on the comment topic;
* log shipping and the connect source: finished log lines -> JSON messages;
* draining and the connect sink: topic values -> text lines;
* geo enrichment: posted messages -> lexicon score and IP location -> JSON lines;
* sentiment: comment messages -> decoded, scored, with per-video counts and
  shares within each micro-batch -> result table partitioned by batch;
* running sentiment: all-time per-video counts kept in Spark's state store
  and added to a state table each micro-batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talkback.functions.decode import decode_comments, format_created_at, utf8_text
from talkback.functions.jsonfmt import connect_envelope, envelope_payload
from talkback.functions.network import ipv4_number
from talkback.functions.shares import sentiment_percentages
from talkback.operators import aggregates
from talkback.operators import model as sentiment
from talkback.operators.joins import locate
from talkback.operators.lexicon import lexicon_scores
from talkback.operators.requests import drop_transport_fields, keep_post_requests, stamp_ingest_time
from talkback.schemas import RESULT_ROW
from talkback.sinks.files import write_text_lines
from talkback.sinks.keyed import KeyedTable
from talkback.sinks.tables import ensure_result_table, write_partition
from talkback.sinks.topic import triggered, write_topic

#: Time format of published events: ISO-8601 UTC with milliseconds.
EVENT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"


def ingest_events(requests: DataFrame, overwrite: bool = True) -> DataFrame:
    """POST requests only, receive time as ``created_at``, transport fields removed."""
    return drop_transport_fields(stamp_ingest_time(keep_post_requests(requests), overwrite))


def event_json(events: DataFrame, time_format: str = EVENT_TIME_FORMAT) -> DataFrame:
    """One JSON object per event (null fields omitted) in a ``value`` column."""
    opts = {"timestampFormat": time_format, "timeZone": "UTC"}
    return events.select(F.to_json(F.struct(*events.columns), opts).alias("value"))


def run_ingest_stream(requests: DataFrame, target: str, checkpoint: str, topic: str = "comments", available_now: bool = False, every: str | None = None) -> StreamingQuery:
    """Publish cleaned request events to the comment topic."""
    return write_topic(event_json(ingest_events(requests)), target, topic, checkpoint, available_now, "ingest", every)


def shipped_lines(lines: DataFrame, type_tag: str = "nginx") -> DataFrame:
    """Log lines with a constant ``type``; nothing is parsed or trimmed."""
    return lines.select("path", "line_no", "message", F.lit(type_tag).alias("type"))


def run_log_shipping(
    lines: DataFrame, target: str, checkpoint: str, topic: str = "access_log", type_tag: str = "nginx", available_now: bool = False
) -> StreamingQuery:
    """Publish each log line as ``{message, type, path}`` on the access-log topic."""
    value = F.to_json(F.struct("message", "type", "path"))
    return write_topic(shipped_lines(lines, type_tag).select(value.alias("value")), target, topic, checkpoint, available_now, "ship_log")


def enveloped_lines(lines: DataFrame) -> DataFrame:
    """Each line wrapped in the schema-and-payload envelope, as ``value``."""
    return lines.select("path", "line_no", connect_envelope("message").alias("value"))


def run_connect_source(lines: DataFrame, target: str, checkpoint: str, topic: str = "connect-test", available_now: bool = False) -> StreamingQuery:
    """Publish enveloped lines to the connect topic."""
    return write_topic(enveloped_lines(lines).select("value"), target, topic, checkpoint, available_now, "connect_source")


def topic_lines(messages: DataFrame) -> DataFrame:
    """``(partition, offset, line)``: each non-null value as UTF-8 text, unparsed."""
    return messages.where(F.col("value").isNotNull()).select("partition", "offset", utf8_text("value").alias("line"))


def envelope_lines(messages: DataFrame) -> DataFrame:
    """``(partition, offset, line)``: the string payload of each enveloped message."""
    lines = messages.select("partition", "offset", envelope_payload(utf8_text("value")).alias("line"))
    return lines.where(F.col("line").isNotNull())


def run_topic_drain(messages: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append each topic value to text files in ``out``, one line per message."""
    return write_text_lines(topic_lines(messages), out, checkpoint, "line", available_now, "drain")


def run_connect_sink(messages: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append each enveloped message's payload to text files in ``out``."""
    return write_text_lines(envelope_lines(messages), out, checkpoint, "line", available_now, "connect_sink")


def enrich_geo(events: DataFrame, lexicon: DataFrame, ranges: DataFrame, key: str | None = "event_id") -> DataFrame:
    """Lexicon score and label of each message plus the country and city of its IP."""
    scored = lexicon_scores(events, lexicon, "message", keys=[key] if key else None)
    numbered = scored.withColumn("_ip", ipv4_number("ip"))
    located = locate(numbered, "_ip", ranges, ("country", "city"), key=key)
    return located.select("event_id", "message", "ip", "score", "sentiment", "country", "city")


def run_geo_enrichment(events: DataFrame, lexicon: DataFrame, ranges: DataFrame, out: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Append each enriched event to a JSON-lines folder, one object per event.

    Each micro-batch is enriched as a bounded table, so lexicons and range
    tables of any size, and overlapping ranges, work as they do in batch.  A
    batch is a folder of its own, which a retry replaces.
    """

    def enrich(batch: DataFrame, batch_id: int) -> None:
        write_partition(enrich_geo(batch, lexicon, ranges), out, "batch_id", int(batch_id), "json")

    writer = events.writeStream.foreachBatch(enrich).option("checkpointLocation", checkpoint)
    return triggered(writer.queryName("geo_enrichment"), available_now).start()


def decoded_messages(messages: DataFrame) -> DataFrame:
    """Decoded comment messages with their position and raw value."""
    return decode_comments(messages, keep=("partition", "offset", "timestamp", "value"))


def score_batch(
    batch: DataFrame, model: PipelineModel, batch_id: int, results: str, quarantine: str, table: str | None = None, deliver: Callable[[DataFrame], None] | None = None
) -> None:
    """Score one micro-batch and store it with per-video figures of this batch only.

    See :func:`run_sentiment_stream`.
    """
    batch = batch.persist()
    try:
        if batch.isEmpty():
            return
        held = batch.where(F.col("comment").isNull())
        if not held.isEmpty():
            write_partition(held.select("partition", "offset", utf8_text("value").alias("value"), "videoId"), quarantine, "batch_id", int(batch_id))
        rows = batch.where(F.col("comment").isNotNull() & F.col("videoId").isNotNull())
        rows = rows.select("partition", "offset", "videoId", format_created_at("created_at").alias("created_at"), "videoTitle", "comment")
        scored = sentiment.score(model, rows).persist()
        counts = aggregates.video_shares(scored).persist()
        try:
            if scored.isEmpty():
                return
            joined = aggregates.attach_video_counts(scored, counts=counts)
            out = joined.select(
                "partition", "offset", "videoId", "created_at", "videoTitle", "comment", "prediction",
                "positive_comments", "negative_comments", "positive_percentage", "negative_percentage",
            )
            write_partition(out.hint("rebalance"), results, "batch_id", int(batch_id), name=table)
            if deliver:
                deliver(out)
        finally:
            counts.unpersist()
            scored.unpersist()
    finally:
        batch.unpersist()


def run_sentiment_stream(
    messages: DataFrame,
    model: PipelineModel,
    results: str,
    quarantine: str,
    checkpoint: str,
    available_now: bool = False,
    table: str | None = None,
    deliver: Callable[[DataFrame], None] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Score comment messages; store each with its video's counts and shares within its micro-batch.

    Messages without a comment go to the quarantine table; those without a
    video are dropped.  An empty batch writes nothing; a retried batch
    replaces its partition.  ``table`` names the results in the catalog;
    ``deliver`` gets the stored rows of each batch, and again those of a
    retried one; ``every`` is the trigger interval.
    """
    spark = messages.sparkSession
    ensure_result_table(spark, results, RESULT_ROW, name=table)
    decoded = decoded_messages(messages)
    writer = decoded.writeStream.foreachBatch(lambda b, i: score_batch(b, model, i, results, quarantine, table, deliver)).option("checkpointLocation", checkpoint)
    return triggered(writer.queryName("sentiment"), available_now, every).start()


def state_table(path: str) -> KeyedTable:
    """The state table at ``path``: each video's figures as of the last batch that had it."""

    def newest(rows: DataFrame) -> DataFrame:
        figures = [c for c in rows.columns if c not in ("videoId", "batch_id")]
        last = rows.groupBy("videoId").agg(F.max(F.struct("batch_id", *figures)).alias("_last"))
        return last.select("videoId", *(f"_last.{c}" for c in ("batch_id", *figures)))

    return KeyedTable(path, ("videoId",), newest)


def merge_state(batch: DataFrame, batch_id: int, path: str) -> None:
    """Bring this batch's videos up to date in the state table; a retried batch changes nothing."""
    state_table(path).merge(sentiment_percentages(batch).withColumn("batch_id", F.lit(int(batch_id))), int(batch_id))


def run_running_sentiment(messages: DataFrame, model: PipelineModel, state: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep all-time per-video counts and shares while the comment stream is read.

    Spark's state store holds the running counts (exactly once across
    restarts through the checkpoint); each micro-batch brings its videos up to
    date in the state table.
    """
    rows = decoded_messages(messages).where(F.col("comment").isNotNull() & F.col("videoId").isNotNull())
    scored = sentiment.score(model, rows.select("videoId", "comment"))
    counts = aggregates.video_counts(scored)
    writer = counts.writeStream.outputMode("update").foreachBatch(lambda b, i: merge_state(b, i, state)).option("checkpointLocation", checkpoint)
    return triggered(writer.queryName("running_sentiment"), available_now).start()


def read_state(spark, path: str) -> DataFrame | None:
    """Each video's current figures, or None before the first batch."""
    rows = state_table(path).read(spark)
    return rows and rows.drop("batch_id")
