"""Streaming jobs whose tables stay right while comments repeat, arrive late or change.

Like the other streaming jobs, each runs to the end of its available input
and resumes where it stopped; the live service also runs until stopped.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from talkback import schemas
from talkback.operators import aggregates, trending
from talkback.operators import model as sentiment
from talkback.operators.versions import current_comments
from talkback.plans.inputs import COMMENTS_TOPIC, charts, topic_source
from talkback.plans.model_jobs import result_documents, sentiment_model
from talkback.session import job_dir, make_dir, table_path, use_utc
from talkback.sinks.search import RESULT_MAPPING, SearchIndex, folder_index_upsert
from talkback.sinks.tables import read_result_table
from talkback.sources.files import read_request_stream, read_table_stream
from talkback.sources.live_log import read_live_logs
from talkback.sources.topic import KAFKA, read_topic, replay_topic, topic_folder
from talkback.streaming import jobs, live
from talkback.streaming.runner import run_until_done


def record_comments_once(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish each posted comment once, and return the published comments."""
    use_utc(spark)
    base = job_dir(spark, "record_comments_once", table_path(folder, "ingest_requests"))
    target = target or f"{base}/topic"
    run_until_done(live.run_recording_once(read_request_stream(spark, folder), target, f"{base}/checkpoint", available_now=True))
    return live.recorded_comments(replay_topic(spark, target, COMMENTS_TOPIC))


RECORD_COMMENTS_ONCE_KEYS_SQL = """SELECT DISTINCT videoId, created_at AS published_at, comment FROM ingest_requests
WHERE http.method = 'POST' AND videoId IS NOT NULL AND comment IS NOT NULL"""


def latest_comment_versions(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Bring the table of newest comment versions up to date with the saved thread responses, and return it."""
    use_utc(spark)
    base = job_dir(spark, "latest_comment_versions", table_path(folder, "thread_responses"))
    table = live.version_table(path or f"{base}/comments")
    responses = read_table_stream(spark, folder, "thread_responses", schemas.THREAD_RESPONSE)
    run_until_done(live.run_comment_versions(responses, table, f"{base}/checkpoint", available_now=True))
    return current_comments(table.read(spark))


LATEST_COMMENT_VERSIONS_SQL = """WITH r AS (SELECT response_id, fetched_at, videoId, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM thread_responses),
c AS (SELECT *, row_number() OVER (PARTITION BY item.id ORDER BY fetched_at DESC, response_id DESC, place) AS age,
    min(fetched_at) OVER (PARTITION BY item.id) AS first_seen, max(fetched_at) OVER (PARTITION BY item.id) AS last_seen FROM r WHERE item.id IS NOT NULL)
SELECT item.id AS comment_id, videoId, item.snippet.topLevelComment.snippet.publishedAt AS created_at, item.snippet.topLevelComment.snippet.updatedAt AS updated_at,
    item.snippet.topLevelComment.snippet.textDisplay AS comment, item.snippet.topLevelComment.snippet.likeCount AS likes, item.snippet.totalReplyCount AS replies,
    first_seen, last_seen FROM c WHERE age = 1"""


def trending_video_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per charted video: how widely it trended, how its views grew and how its commenters felt.

    Each comment counts once, by its newest version.
    """
    comments = latest_comment_versions(spark, folder).where("comment IS NOT NULL AND videoId IS NOT NULL")
    counts = aggregates.video_counts(sentiment.score(sentiment_model(spark, folder), comments.select("videoId", "comment")))
    return trending.with_comment_figures(trending.charted_videos(charts(spark, folder)), counts)


def windowed_video_sentiment(spark: SparkSession, folder: str, minutes: int = 15, lateness: str = "24 hours", path: str | None = None) -> DataFrame:
    """Positive and negative comments per video and window of ``minutes``, kept while the comment stream is read."""
    use_utc(spark)
    base = f"{job_dir(spark, 'windowed_video_sentiment', topic_source(folder), table_path(folder, 'training_posts'))}/{int(minutes)}-{lateness.replace(' ', '-')}"
    table = live.window_table(path or f"{base}/windows")
    messages = read_topic(spark, topic_source(folder), COMMENTS_TOPIC)
    run_until_done(live.run_windowed_sentiment(messages, sentiment_model(spark, folder), table, f"{base}/checkpoint", minutes, lateness, available_now=True))
    return live.window_shares(table.read(spark)).select(
        "videoId", "window_start", "window_end", "positive_comments", "negative_comments", "positive_percentage", "negative_percentage"
    )


def live_service(
    spark: SparkSession,
    folder: str,
    base: str,
    topic: str | None = None,
    index: SearchIndex | None = None,
    table: str | None = None,
    every: str | None = None,
    max_files: int | None = None,
    max_offsets: int | None = None,
) -> live.ChainedStreams:
    """The live service over the request events of ``folder``: one stream publishes comments, the next scores them.

    ``topic`` is a Kafka address or a folder.  Scored comments are stored
    under ``base``, named ``table`` in the catalog, and as documents in
    ``index``, which is created if absent, or else in a folder index.  A
    document's id is its message's place in the topic, so a retried batch
    replaces its documents.  ``every`` is the trigger interval; ``max_files``
    and ``max_offsets`` limit what a batch reads.
    """
    use_utc(spark)
    topic = topic or f"{base}/topic"
    model = sentiment_model(spark, folder)
    if index:
        index.create(index.name, RESULT_MAPPING)
    upsert: Callable = index.upsert if index else lambda documents: folder_index_upsert(spark, documents, f"{base}/index")

    def publish(to_end: bool):
        requests = read_request_stream(spark, folder, max_files_per_trigger=max_files)
        return jobs.run_ingest_stream(requests, topic, f"{base}/publish", COMMENTS_TOPIC, to_end, every)

    def score(to_end: bool):
        if not topic.startswith(KAFKA):
            make_dir(spark, topic_folder(topic, COMMENTS_TOPIC))  # a stream reads only folders that exist
        messages = read_topic(spark, topic, COMMENTS_TOPIC, "earliest", max_offsets, max_files)
        deliver = lambda rows: upsert(result_documents(rows, COMMENTS_TOPIC))
        return jobs.run_sentiment_stream(messages, model, f"{base}/results", f"{base}/quarantine", f"{base}/score", to_end, table, deliver, every)

    return live.ChainedStreams([publish, score])


def serve_live_sentiment(spark: SparkSession, folder: str, **options) -> DataFrame:
    """Run the live service to the end of its input; returns the scored comments.

    See :func:`live_service` for the options, and to run it until stopped.
    """
    base = job_dir(spark, "serve_live_sentiment", table_path(folder, "ingest_requests"), table_path(folder, "training_posts"))
    options = {"table": f"live_sentiment_{os.path.basename(base)}"} | options
    live_service(spark, folder, base, **options).run_to_end()
    return read_result_table(spark, f"{base}/results", schemas.RESULT_ROW).select(
        "batch_id", "created_at", "videoId", "videoTitle", "comment", "prediction",
        "positive_comments", "negative_comments", "positive_percentage", "negative_percentage",
    )


def log_service(spark: SparkSession, root: str, base: str, topic: str | None = None, pattern: str | None = None, every: str | None = None) -> live.ChainedStreams:
    """Follow the live access logs under the folder ``root`` and publish each finished line once.

    The lines are also stored under ``base``; see :func:`followed_lines`.
    """
    lines = lambda: read_live_logs(spark, root, f"{base.removeprefix('file:')}/ledger.json", pattern=pattern)
    start = lambda to_end: live.run_log_following(lines(), topic or f"{base}/topic", f"{base}/lines", f"{base}/checkpoint", available_now=to_end, every=every)
    return live.ChainedStreams([start], runs=2)


def followed_lines(spark: SparkSession, base: str) -> DataFrame:
    """The lines that :func:`log_service` has read, with their places in their logs."""
    return spark.read.schema(live.FOLLOWED_LINE).parquet(f"{base}/lines").select("log", "position", "message", "type")
