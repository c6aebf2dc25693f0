"""Streaming jobs run to the end of their available input.

Each job streams its input folder (a table's files as they land) with a
checkpoint and sinks under the shared folder, keyed by the input, so a
rerun resumes instead of repeating.  The returned DataFrame is the job's
result: read back from its table sink, or, for topic and text sinks whose
format drops columns, the same transformation applied to the bounded table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talkback import schemas
from talkback.plans.inputs import COMMENTS_TOPIC, requests, table, topic_source
from talkback.plans.model_jobs import sentiment_model
from talkback.session import job_dir, table_path, use_utc
from talkback.sinks.tables import read_result_table
from talkback.sources.files import read_request_stream, read_table_stream
from talkback.sources.topic import read_topic, replay_topic
from talkback.streaming import jobs
from talkback.streaming.runner import run_until_done


def _base(spark: SparkSession, name: str, *inputs: str) -> str:
    use_utc(spark)
    return job_dir(spark, name, *inputs)


def ingest_comment_requests(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream landed request events, clean them and publish them to the comment topic."""
    base = _base(spark, "ingest_comment_requests", table_path(folder, "ingest_requests"))
    q = jobs.run_ingest_stream(read_request_stream(spark, folder), target or f"{base}/topic", f"{base}/checkpoint", available_now=True)
    run_until_done(q)
    return jobs.ingest_events(requests(spark, folder))


def ship_access_log(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream finished access-log lines, tag them ``nginx`` and publish them to the access-log topic."""
    base = _base(spark, "ship_access_log", table_path(folder, "access_log_lines"))
    stream = read_table_stream(spark, folder, "access_log_lines", schemas.ACCESS_LOG_LINE)
    run_until_done(jobs.run_log_shipping(stream, target or f"{base}/topic", f"{base}/checkpoint", available_now=True))
    return jobs.shipped_lines(table(spark, folder, "access_log_lines", schemas.ACCESS_LOG_LINE))


SHIP_ACCESS_LOG_SQL = "SELECT path, line_no, message, 'nginx' AS type FROM access_log_lines"


def connect_file_source(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream log lines into the connect topic, each in the schema-and-payload envelope."""
    base = _base(spark, "connect_file_source", table_path(folder, "access_log_lines"))
    stream = read_table_stream(spark, folder, "access_log_lines", schemas.ACCESS_LOG_LINE)
    run_until_done(jobs.run_connect_source(stream, target or f"{base}/topic", f"{base}/checkpoint", available_now=True))
    return jobs.enveloped_lines(table(spark, folder, "access_log_lines", schemas.ACCESS_LOG_LINE))


def drain_topic_values(spark: SparkSession, folder: str, topic: str = "access_log", out: str | None = None) -> DataFrame:
    """Drain a topic's values into text lines, checkpointed so a rerun repeats no line."""
    base = _base(spark, "drain_topic_values", topic_source(folder), topic)
    stream = read_topic(spark, topic_source(folder), topic)
    run_until_done(jobs.run_topic_drain(stream, out or f"{base}/lines", f"{base}/checkpoint", available_now=True))
    return jobs.topic_lines(replay_topic(spark, topic_source(folder), topic))


DRAIN_TOPIC_VALUES_SQL = """SELECT "partition", "offset", decode(value) AS line FROM topic_messages
WHERE topic = 'access_log' AND value IS NOT NULL"""


def connect_file_sink(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Drain the connect topic's enveloped messages into text lines, one payload per line."""
    base = _base(spark, "connect_file_sink", topic_source(folder))
    stream = read_topic(spark, topic_source(folder), "connect-test")
    run_until_done(jobs.run_connect_sink(stream, out or f"{base}/lines", f"{base}/checkpoint", available_now=True))
    return jobs.envelope_lines(replay_topic(spark, topic_source(folder), "connect-test"))


CONNECT_FILE_SINK_SQL = """WITH v AS (SELECT "partition", "offset", TRY(decode(value)) AS t FROM topic_messages WHERE topic = 'connect-test'),
j AS (SELECT "partition", "offset", CASE WHEN json_valid(t) THEN CAST(t AS JSON) END AS o FROM v)
SELECT "partition", "offset", json_extract_string(o, '$.payload') AS line FROM j
WHERE json_type(o) = 'OBJECT' AND json_type(o, '$.payload') = 'VARCHAR'"""


def score_comment_stream(spark: SparkSession, folder: str, results: str | None = None) -> DataFrame:
    """Score the comment topic as a stream and store each message with its micro-batch's video figures."""
    base = _base(spark, "score_comment_stream", topic_source(folder), table_path(folder, "training_posts"))
    results = results or f"{base}/results"
    model = sentiment_model(spark, folder)
    stream = read_topic(spark, topic_source(folder), COMMENTS_TOPIC)
    run_until_done(jobs.run_sentiment_stream(stream, model, results, f"{base}/quarantine", f"{base}/checkpoint", available_now=True))
    out = read_result_table(spark, results, schemas.RESULT_ROW)
    return out.select(
        "partition", "offset", "batch_id", "videoId", "created_at", "videoTitle", "comment", "prediction",
        "positive_comments", "negative_comments", "positive_percentage", "negative_percentage",
    )


def running_video_sentiment(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Keep running all-time per-video counts and shares while the comment stream is read."""
    base = _base(spark, "running_video_sentiment", topic_source(folder), table_path(folder, "training_posts"))
    state = state or f"{base}/state"
    model = sentiment_model(spark, folder)
    stream = read_topic(spark, topic_source(folder), COMMENTS_TOPIC)
    run_until_done(jobs.run_running_sentiment(stream, model, state, f"{base}/checkpoint", available_now=True))
    current = jobs.read_state(spark, state)
    if current is None:
        return spark.createDataFrame(
            [], "videoId STRING, positive_comments BIGINT, negative_comments BIGINT, positive_percentage DOUBLE, negative_percentage DOUBLE"
        )
    return current.select("videoId", "positive_comments", "negative_comments", "positive_percentage", "negative_percentage")


CONNECT_FILE_SOURCE_SQL = """SELECT path, line_no,
    '{"schema":{"type":"string","optional":false},"payload":' || CAST(to_json(message) AS VARCHAR) || '}' AS value
FROM access_log_lines"""
