"""Data-quality jobs: repeated messages, retried requests and hourly sentiment.

Producers retry, clients resend, and trending videos spike; these jobs size
the duplicates before de-duplication is designed and give the dashboard a
per-hour view of sentiment.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkback.functions.decode import utf8_text
from talkback.functions.shares import sentiment_percentages
from talkback.operators.aggregates import video_counts
from talkback.operators.harvest import flatten_chart
from talkback.operators.requests import keep_post_requests
from talkback.plans.inputs import charts, decoded_comments, requests, table, threads
from talkback.plans.model_jobs import scored_harvest, scored_topic
from talkback.plans.topic_jobs import DECODED_COMMENTS_CTE
from talkback.schemas import TOPIC_ROW

BODY_FIELDS = ("videoId", "videoTitle", "created_at", "comment", "message")


def repeated_topic_values(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, each message value published more than once, with its first and last position.

    Groups on the exact value bytes with partial aggregation, so a value
    repeated millions of times is pre-counted in every task.
    """
    messages = table(spark, folder, "topic_messages", TOPIC_ROW).where(F.col("value").isNotNull())
    pos = F.struct("partition", "offset")
    groups = messages.groupBy("topic", "value").agg(F.count(F.lit(1)).alias("copies"), F.min(pos).alias("_first"), F.max(pos).alias("_last"))
    return groups.where(F.col("copies") >= 2).select(
        "topic",
        "copies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
        F.col("_last.partition").alias("last_partition"),
        F.col("_last.offset").alias("last_offset"),
        utf8_text("value").alias("value"),
    )


REPEATED_TOPIC_VALUES_SQL = """SELECT topic, COUNT(*) AS copies,
    arg_min("partition", ("partition", "offset")) AS first_partition, arg_min("offset", ("partition", "offset")) AS first_offset,
    arg_max("partition", ("partition", "offset")) AS last_partition, arg_max("offset", ("partition", "offset")) AS last_offset,
    TRY(decode(value)) AS value
FROM topic_messages WHERE value IS NOT NULL GROUP BY topic, value HAVING COUNT(*) >= 2"""


def request_retry_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """POST bodies received more than once (client retries, double recording), with their time span.

    A body is identified by its parsed fields (nulls compare equal); the
    span is the seconds between its first and last receipt.
    """
    posts = keep_post_requests(requests(spark, folder))
    groups = posts.groupBy(*BODY_FIELDS).agg(
        F.count(F.lit(1)).alias("copies"), F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at")
    )
    span = (F.unix_micros("last_received_at") - F.unix_micros("first_received_at")) / F.lit(1_000_000.0)
    return groups.where(F.col("copies") >= 2).select(*BODY_FIELDS, "copies", "first_received_at", "last_received_at", span.alias("span_seconds"))


REQUEST_RETRY_BURSTS_SQL = """SELECT videoId, videoTitle, created_at, comment, message, COUNT(*) AS copies,
    MIN(received_at) AS first_received_at, MAX(received_at) AS last_received_at,
    (epoch_us(MAX(received_at)) - epoch_us(MIN(received_at))) / 1000000.0 AS span_seconds
FROM ingest_requests WHERE http.method = 'POST'
GROUP BY videoId, videoTitle, created_at, comment, message HAVING COUNT(*) >= 2"""


def hourly_video_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Per video and hour of publication: positive and negative counts and shares of the scored topic.

    Comments without a time are counted under a null hour.
    """
    scored = scored_topic(spark, folder)
    hour = F.date_format(F.date_trunc("hour", F.to_timestamp("created_at")), "yyyy-MM-dd'T'HH:00:00")
    counts = video_counts(scored.withColumn("hour", hour), keys=("videoId", "hour"))
    return sentiment_percentages(counts).select(
        "videoId", "hour", "positive_comments", "negative_comments", "positive_percentage", "negative_percentage"
    )


def late_comment_messages(spark: SparkSession, folder: str, threshold_hours: float = 1.0) -> DataFrame:
    """Comment messages published more than ``threshold_hours`` after they were created.

    The lag is the broker timestamp minus the payload's ``created_at``; it is
    computed per message (no ordering across the topic), and sizes the
    watermark that windowed counts over ``created_at`` would need.
    """
    d = decoded_comments(spark, folder).where(F.col("created_at").isNotNull())
    lag = (F.unix_micros("timestamp") - F.unix_micros("created_at")) / F.lit(1_000_000.0)
    late = d.withColumn("lag_seconds", lag).where(F.col("lag_seconds") > F.lit(float(threshold_hours) * 3600.0))
    return late.select("partition", "offset", "videoId", "created_at", "timestamp", "lag_seconds")


LATE_COMMENT_MESSAGES_SQL = f"""WITH {DECODED_COMMENTS_CTE}
SELECT "partition", "offset", videoId, created_at, "timestamp",
    (epoch_us("timestamp") - epoch_us(created_at)) / 1000000.0 AS lag_seconds
FROM decoded WHERE created_at IS NOT NULL AND (epoch_us("timestamp") - epoch_us(created_at)) / 1000000.0 > 3600.0"""


def chart_churn_by_region(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """Per region and pair of consecutive crawls, the videos that entered and left the top ``n``.

    Each crawl of a region is represented by its latest non-empty chart
    (greatest ``fetched_at``, then ``response_id``); crawls are ordered by
    that chart's time.  ``entered`` rows carry the video's position in the
    newer chart, ``left`` rows its position in the older one.  The ordering
    window holds one row per crawl of a region, never chart items.
    """
    usable = charts(spark, folder).where(F.col("region").isNotNull() & (F.size("items.id") > 0))
    chosen = usable.groupBy("region", "crawl_id").agg(F.max(F.struct("fetched_at", "response_id")).alias("_m"))
    order = Window.partitionBy("region").orderBy(F.col("_m.fetched_at"), F.col("_m.response_id"))
    crawls = chosen.select("region", "crawl_id", F.col("_m.response_id").alias("response_id"), F.lag("crawl_id").over(order).alias("previous_crawl_id"))
    picked = usable.join(crawls.select("response_id"), "response_id", "left_semi")
    items = flatten_chart(picked, n).where(F.col("videoId").isNotNull()).groupBy("region", "crawl_id", "videoId").agg(F.min("position").alias("position"))
    pairs = crawls.where(F.col("previous_crawl_id").isNotNull()).select("region", "crawl_id", "previous_crawl_id")
    cur = items.join(pairs, ["region", "crawl_id"])
    prev = items.withColumnRenamed("crawl_id", "previous_crawl_id").join(pairs, ["region", "previous_crawl_id"])
    keys = ["region", "crawl_id", "previous_crawl_id", "videoId"]
    entered = cur.join(prev.select(*keys), keys, "left_anti").withColumn("change", F.lit("entered"))
    left = prev.join(cur.select(*keys), keys, "left_anti").withColumn("change", F.lit("left"))
    cols = ["region", "crawl_id", "previous_crawl_id", "videoId", "change", "position"]
    return entered.select(*cols).unionByName(left.select(*cols))


CHART_CHURN_BY_REGION_SQL = """WITH usable AS (
    SELECT * FROM chart_responses WHERE region IS NOT NULL AND len(items) > 0),
chosen AS (
    SELECT region, crawl_id, arg_max(response_id, (fetched_at, response_id)) AS response_id, max((fetched_at, response_id)) AS m
    FROM usable GROUP BY region, crawl_id),
crawls AS (
    SELECT region, crawl_id, response_id, lag(crawl_id) OVER (PARTITION BY region ORDER BY m) AS previous_crawl_id FROM chosen),
items AS (
    SELECT c.region, c.crawl_id, u.item.id AS videoId, MIN(u.position) AS position
    FROM crawls c JOIN (
        SELECT response_id, CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS item FROM usable
    ) u ON u.response_id = c.response_id
    WHERE u.position < 10 AND u.item.id IS NOT NULL GROUP BY ALL),
pairs AS (SELECT region, crawl_id, previous_crawl_id FROM crawls WHERE previous_crawl_id IS NOT NULL),
cur AS (SELECT i.region, i.crawl_id, p.previous_crawl_id, i.videoId, i.position FROM items i JOIN pairs p USING (region, crawl_id)),
prev AS (SELECT p.region, p.crawl_id, p.previous_crawl_id, i.videoId, i.position FROM items i JOIN pairs p
         ON i.region = p.region AND i.crawl_id = p.previous_crawl_id)
SELECT region, crawl_id, previous_crawl_id, videoId, 'entered' AS change, position FROM cur
WHERE NOT EXISTS (SELECT 1 FROM prev WHERE prev.region = cur.region AND prev.crawl_id = cur.crawl_id AND prev.videoId = cur.videoId)
UNION ALL
SELECT region, crawl_id, previous_crawl_id, videoId, 'left' AS change, position FROM prev
WHERE NOT EXISTS (SELECT 1 FROM cur WHERE cur.region = prev.region AND cur.crawl_id = prev.crawl_id AND cur.videoId = prev.videoId)"""


def video_sentiment_by_crawl_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per video and crawl of its harvested comments: positive share and its change since the video's previous crawl.

    Harvested comments of every region are scored with the saved model and
    counted per crawl and video; crawls are ordered by their first fetch
    time.  The ordering window holds one row per crawl of a video.
    """
    scored = scored_harvest(spark, folder, None)
    shares = sentiment_percentages(video_counts(scored, keys=("crawl_id", "videoId")))
    crawl_time = threads(spark, folder).groupBy("crawl_id").agg(F.min("fetched_at").alias("crawl_started_at"))
    timed = shares.join(crawl_time, "crawl_id", "left")
    order = Window.partitionBy("videoId").orderBy("crawl_started_at", "crawl_id")
    previous = F.lag("positive_percentage").over(order)
    return timed.select(
        "videoId",
        "crawl_id",
        "crawl_started_at",
        "positive_comments",
        "negative_comments",
        "positive_percentage",
        F.lag("crawl_id").over(order).alias("previous_crawl_id"),
        (F.col("positive_percentage") - previous).alias("positive_percentage_change"),
    )
