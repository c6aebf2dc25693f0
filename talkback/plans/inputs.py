"""Loading the input tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback import schemas
from talkback.functions.decode import decode_comments
from talkback.session import table_path, use_utc
from talkback.sources import read_chart_responses, read_table, read_thread_responses, read_training_posts, replay_topic

COMMENTS_TOPIC = "comments"


def topic_source(folder: str) -> str:
    """The message topic table of ``folder``."""
    return table_path(folder, "topic_messages")


def comment_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Raw messages of the comment topic, from the earliest offset."""
    use_utc(spark)
    return replay_topic(spark, topic_source(folder), COMMENTS_TOPIC)


def decoded_comments(spark: SparkSession, folder: str) -> DataFrame:
    """``partition, offset, timestamp, created_at, videoTitle, comment, videoId`` of every comment message."""
    return decode_comments(comment_messages(spark, folder))


def charts(spark: SparkSession, folder: str) -> DataFrame:
    """Saved trending-chart responses."""
    use_utc(spark)
    return read_chart_responses(spark, table_path(folder, "chart_responses"), "parquet")


def threads(spark: SparkSession, folder: str) -> DataFrame:
    """Saved comment-thread responses."""
    use_utc(spark)
    return read_thread_responses(spark, table_path(folder, "thread_responses"), "parquet")


def training_posts(spark: SparkSession, folder: str) -> DataFrame:
    """The labelled training posts."""
    use_utc(spark)
    return read_training_posts(spark, table_path(folder, "training_posts"))


def requests(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded HTTP request events."""
    use_utc(spark)
    return read_table(spark, folder, "ingest_requests", schemas.REQUEST_EVENT)


def table(spark: SparkSession, folder: str, name: str, schema=None) -> DataFrame:
    """Any table of ``folder``, optionally read with a declared schema."""
    use_utc(spark)
    return read_table(spark, folder, name, schema)


def with_text(df: DataFrame, text: str = "comment") -> DataFrame:
    """Rows whose text is not null (the model cannot tokenise null)."""
    return df.where(F.col(text).isNotNull())
