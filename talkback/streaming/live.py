"""Streams that keep a table right while comments repeat, arrive late or change.

* each posted comment published once, however often it is posted;
* harvested comments merged into a table of their newest versions;
* sentiment counts per video and window of time;
* live log files followed as they grow and rotate;
* the live service: publishing and scoring as two chained streams.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from talkback.functions.shares import sentiment_percentages
from talkback.operators import aggregates
from talkback.operators import model as sentiment
from talkback.operators.requests import keep_post_requests
from talkback.operators.versions import comment_copies, newest_copies
from talkback.sinks.keyed import KeyedTable
from talkback.sinks.tables import write_partition
from talkback.sinks.topic import triggered, write_topic, write_topic_batch
from talkback.streaming.jobs import decoded_messages, event_json
from talkback.streaming.runner import run_until_done

#: Times of comments that are published once, to the microsecond.
EXACT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
FOLLOWED_LINE = "log STRING, position BIGINT, message STRING, type STRING, batch_id BIGINT"
RECORDED_COMMENT = "videoId STRING, published_at STRING, comment STRING, created_at TIMESTAMP, videoTitle STRING"


def distinct_comments(requests: DataFrame) -> DataFrame:
    """One row per comment among POST requests with a video and a text.

    Requests carry the same comment if video, text and publish time are equal
    to the character, a missing time included.  On a stream, a digest of each
    comment stays in the state store, with no time limit.
    """
    posts = keep_post_requests(requests).where("videoId IS NOT NULL AND comment IS NOT NULL")
    rows = posts.select("videoId", F.col("created_at").alias("published_at"), "comment", F.col("received_at").alias("created_at"), "videoTitle")
    same = F.unhex(F.sha2(F.to_json(F.struct("videoId", "published_at", "comment")), 256))  # a null field is left out
    return rows.withColumn("_same", same).dropDuplicates(["_same"]).drop("_same")


def run_recording_once(requests: DataFrame, target: str, checkpoint: str, topic: str = "comments", available_now: bool = False) -> StreamingQuery:
    """Publish each distinct comment as one JSON message.

    Micro-batches and restarts share the state, so a repeat adds no message
    however late it comes.  A batch retried after a failure is published again
    only where the topic cannot replace it, as in Kafka.
    """
    return write_topic(event_json(distinct_comments(requests), EXACT_TIME_FORMAT), target, topic, checkpoint, available_now, "record_once")


def recorded_comments(messages: DataFrame) -> DataFrame:
    """The comments in messages of :func:`run_recording_once`."""
    data = F.from_json(F.col("value").cast("string"), RECORDED_COMMENT, {"timestampFormat": EXACT_TIME_FORMAT, "timeZone": "UTC"})
    return messages.select(data.alias("_data")).select("_data.*")


def version_table(path: str, buckets: int = 16) -> KeyedTable:
    """The table of newest comment versions at ``path``."""
    return KeyedTable(path, ("comment_id",), newest_copies, buckets)


def run_comment_versions(responses: DataFrame, table: KeyedTable, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Merge thread responses into the table of newest versions as they are saved."""
    writer = responses.writeStream.foreachBatch(lambda batch, i: table.merge(comment_copies(batch), i)).option("checkpointLocation", checkpoint)
    return triggered(writer.queryName("comment_versions"), available_now).start()


def window_table(path: str) -> KeyedTable:
    """Counts per video and window at ``path``, cut by day: a day that gets no more messages is not touched again."""
    counts = ("positive_comments", "negative_comments")
    total = lambda rows: rows.groupBy("videoId", "window_start", "window_end").agg(*(F.sum(c).alias(c) for c in counts))
    return KeyedTable(path, ("videoId", "window_start"), total, bucket=F.date_format("window_start", "yyyy-MM-dd"))


def timely_comments(messages: DataFrame, lateness: str) -> DataFrame:
    """Decoded comment messages with all fields set, published within ``lateness`` of their time.

    Each message is judged by its own two times, so one with a wrong time
    makes no other late, as a watermark would.
    """
    rows = decoded_messages(messages).where("created_at IS NOT NULL AND comment IS NOT NULL AND videoId IS NOT NULL")
    return rows.where(F.col("timestamp") <= F.col("created_at") + F.expr(f"INTERVAL {lateness}"))


def run_windowed_sentiment(
    messages: DataFrame, model: PipelineModel, table: KeyedTable, checkpoint: str, minutes: int = 15, lateness: str = "24 hours", available_now: bool = False
) -> StreamingQuery:
    """Add each micro-batch's positive and negative comments to the windows of their time.

    The stream itself keeps no counts: a batch adds to the windows that its
    messages touch, once even if it is retried.
    """

    def add(batch: DataFrame, batch_id: int) -> None:
        scored = sentiment.score(model, batch).withColumn("window", F.window("created_at", f"{int(minutes)} minutes"))
        rows = scored.select("videoId", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "prediction")
        table.merge(aggregates.video_counts(rows, ("videoId", "window_start", "window_end")), batch_id)

    rows = timely_comments(messages, lateness).select("videoId", "comment", "created_at")
    return triggered(rows.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).queryName("windowed_sentiment"), available_now).start()


def window_shares(counts: DataFrame) -> DataFrame:
    """Rows of a window table with the shares of both counts."""
    return sentiment_percentages(counts)


class ChainedStreams:
    """Streams that each read what the one before writes, started and stopped as one.

    ``starts`` are functions that start a stream, told whether it ends with its
    input.  Each keeps its own checkpoint, so the chain resumes where it stopped.
    Some sources end a run with the batch in which the last run was stopped;
    with these it takes two ``runs`` to reach the end.
    """

    def __init__(self, starts: Sequence[Callable[[bool], StreamingQuery]], runs: int = 1) -> None:
        self.starts, self.runs = starts, runs
        self.queries: list[StreamingQuery] = []

    def run_to_end(self) -> None:
        """Run every stream to the end of its input, in order."""
        for start in self.starts:
            for _ in range(self.runs):
                run_until_done(start(True))

    def start(self) -> ChainedStreams:
        """Start all streams, to run until :meth:`stop`."""
        try:
            for start in self.starts:
                self.queries.append(start(False))
        except Exception:
            self.stop()
            raise
        return self

    def wait(self, seconds: float | None = None, poll: float = 1.0) -> bool:
        """Wait until the streams stop, or for so long; whether they have.  If one fails, all stop and its error is raised."""
        waited = 0.0
        while all(q.isActive for q in self.queries):
            if seconds is not None and waited >= seconds:
                return False
            self.queries[0].awaitTermination(poll)
            waited += poll
        self.stop()
        for q in self.queries:
            if q.exception():
                raise RuntimeError(f"stream {q.name or q.id} failed: {q.exception()}")
        return True

    def stop(self) -> None:
        """Stop all streams, the first one first."""
        for q in self.queries:
            q.stop()


def run_log_following(lines: DataFrame, target: str, table: str, checkpoint: str, type_tag: str = "nginx", available_now: bool = False, every: str | None = None) -> StreamingQuery:
    """Publish each finished line of live logs to the access-log topic, and store it with its place in the log.

    ``lines`` come from :func:`talkback.sources.live_log.read_live_logs`.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_partition(batch.withColumn("type", F.lit(type_tag)), table, "batch_id", int(batch_id))
        stored = batch.sparkSession.read.schema(FOLLOWED_LINE).parquet(table).where(F.col("batch_id") == int(batch_id))  # the logs are read once
        write_topic_batch(stored.select(F.to_json(F.struct("message", "type", F.col("log").alias("path"))).alias("value")), target, "access_log", batch_id)

    return triggered(lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint).queryName("follow_logs"), available_now, every).start()
