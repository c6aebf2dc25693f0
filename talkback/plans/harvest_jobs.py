"""Jobs over saved trending-chart and comment-thread responses.

They rebuild the harvest of trending comments as table work: flatten the
saved responses, keep regions and the first items of each response, join
comments to the chart items that led to their fetch, and count fetches,
failures and repeats.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from talkback.functions.jsonfmt import to_json_documents
from talkback.operators import harvest
from talkback.plans.inputs import charts, threads
from talkback.session import job_dir, table_path
from talkback.sinks.versioned import write_version

#: DuckDB: chart items with 0-based positions.
_CHART_ITEMS = """(SELECT response_id, crawl_id, region, fetched_at, error,
        CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS item
    FROM chart_responses)"""

#: DuckDB: comment threads with 0-based positions.
_THREAD_ITEMS = """(SELECT response_id, crawl_id, region, videoId, error,
        CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position, unnest(items) AS item
    FROM thread_responses)"""

_CHART_COLS = "response_id, crawl_id, region, fetched_at, position, item.id AS videoId, item.snippet.title AS videoTitle"
_THREAD_COLS = """response_id, crawl_id, region, videoId, position, item.id AS comment_id,
    item.snippet.topLevelComment.snippet.publishedAt AS created_at, item.snippet.topLevelComment.snippet.textDisplay AS comment"""


def flatten_chart_items(spark: SparkSession, folder: str) -> DataFrame:
    """One row per listed video of every saved chart response, with region and position."""
    return harvest.flatten_chart(charts(spark, folder))


FLATTEN_CHART_ITEMS_SQL = f"SELECT {_CHART_COLS} FROM {_CHART_ITEMS}"


def flatten_comment_threads(spark: SparkSession, folder: str) -> DataFrame:
    """One row per top-level comment of every saved thread response, in response order."""
    return harvest.flatten_threads(threads(spark, folder))


FLATTEN_COMMENT_THREADS_SQL = f"SELECT {_THREAD_COLS} FROM {_THREAD_ITEMS}"


def classify_fetch_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Failed comment fetches: comments turned off, or another error."""
    return harvest.classify_fetch_errors(threads(spark, folder))


CLASSIFY_FETCH_ERRORS_SQL = """SELECT response_id, videoId, error.code AS code,
    CASE WHEN COALESCE(contains(error.message, 'disabled comments'), false) THEN 'comments_disabled' ELSE 'other' END AS reason,
    error.message AS message
FROM thread_responses WHERE error IS NOT NULL"""


def keep_regions(spark: SparkSession, folder: str, regions: Iterable[str] = ("IT",)) -> DataFrame:
    """Chart items of the given region codes only (exact match)."""
    return harvest.keep_regions(harvest.flatten_chart(charts(spark, folder)), regions)


KEEP_REGIONS_SQL = f"SELECT {_CHART_COLS} FROM {_CHART_ITEMS} WHERE region IN ('IT')"


def top_videos_per_region(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    """The first ``n`` videos of every saved chart response."""
    return harvest.top_videos_per_region(charts(spark, folder), n)


TOP_VIDEOS_PER_REGION_SQL = f"SELECT {_CHART_COLS} FROM {_CHART_ITEMS} WHERE position < 10"


def first_threads_per_video(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    """The first ``n`` comment threads of every saved thread response."""
    return harvest.first_threads_per_video(threads(spark, folder), n)


FIRST_THREADS_PER_VIDEO_SQL = f"SELECT {_THREAD_COLS} FROM {_THREAD_ITEMS} WHERE position < 100"


def attach_video_title(spark: SparkSession, folder: str) -> DataFrame:
    """Each fetched comment with the id and title of the chart item that led to its fetch."""
    joined = harvest.attach_video_title(harvest.flatten_threads(threads(spark, folder)), harvest.flatten_chart(charts(spark, folder)))
    return joined.select(
        "thread_response_id", "thread_position", "chart_response_id", "chart_position", "videoId", "videoTitle", "created_at", "comment"
    )


ATTACH_VIDEO_TITLE_SQL = f"""SELECT t.response_id AS thread_response_id, t.position AS thread_position,
    c.response_id AS chart_response_id, c.position AS chart_position, t.videoId, c.item.snippet.title AS videoTitle,
    t.item.snippet.topLevelComment.snippet.publishedAt AS created_at, t.item.snippet.topLevelComment.snippet.textDisplay AS comment
FROM {_THREAD_ITEMS} t JOIN {_CHART_ITEMS} c
  ON t.crawl_id = c.crawl_id AND t.region = c.region AND t.videoId = c.item.id"""


def harvested_comment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: successful fetches, comments returned and distinct comment ids."""
    return harvest.harvested_comment_counts(threads(spark, folder))


HARVESTED_COMMENT_COUNTS_SQL = f"""WITH v AS (
    SELECT videoId, COUNT(*) FILTER (WHERE items IS NOT NULL) AS fetches,
           CAST(COALESCE(SUM(len(items)) FILTER (WHERE items IS NOT NULL), 0) AS BIGINT) AS comments
    FROM thread_responses GROUP BY videoId),
d AS (SELECT videoId, COUNT(DISTINCT item.id) AS distinct_comments FROM {_THREAD_ITEMS} GROUP BY videoId)
SELECT v.videoId, v.fetches, v.comments, COALESCE(d.distinct_comments, 0) AS distinct_comments
FROM v LEFT JOIN d ON v.videoId IS NOT DISTINCT FROM d.videoId"""


def fetch_error_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Failed comment fetches per reason: responses and distinct videos."""
    return harvest.fetch_error_counts(harvest.classify_fetch_errors(threads(spark, folder)))


FETCH_ERROR_COUNTS_SQL = f"""SELECT reason, COUNT(*) AS responses, COUNT(DISTINCT videoId) AS videos
FROM ({CLASSIFY_FETCH_ERRORS_SQL}) GROUP BY reason"""


def videos_in_many_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Videos in the top ten of two or more regions of one crawl."""
    return harvest.videos_in_many_regions(charts(spark, folder), 10)


VIDEOS_IN_MANY_REGIONS_SQL = f"""SELECT crawl_id, videoId, COUNT(DISTINCT region) AS regions, MIN(position) AS best_position
FROM (SELECT {_CHART_COLS} FROM {_CHART_ITEMS} WHERE position < 10) WHERE videoId IS NOT NULL
GROUP BY crawl_id, videoId HAVING COUNT(DISTINCT region) >= 2"""


def latest_trending_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Each region's most recent trending chart, its first ten videos."""
    return harvest.latest_chart_per_region(charts(spark, folder), 10)


LATEST_TRENDING_BY_REGION_SQL = f"""WITH latest AS (
    SELECT region, arg_max(response_id, (fetched_at, response_id)) AS rid FROM chart_responses
    WHERE region IS NOT NULL AND len(items) > 0 GROUP BY region)
SELECT c.region, c.position, c.response_id, c.fetched_at, c.item.id AS videoId, c.item.snippet.title AS videoTitle
FROM {_CHART_ITEMS} c JOIN latest l ON c.response_id = l.rid WHERE c.position < 10"""


def crawl_fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per crawl: chart and comment fetches, failures and items returned."""
    return harvest.crawl_fetch_summary(charts(spark, folder), threads(spark, folder))


CRAWL_FETCH_SUMMARY_SQL = """WITH c AS (
    SELECT crawl_id, COUNT(*) AS charts, COUNT(*) FILTER (WHERE error IS NOT NULL) AS failed_charts,
           CAST(COALESCE(SUM(len(items)), 0) AS BIGINT) AS chart_items FROM chart_responses GROUP BY crawl_id),
t AS (
    SELECT crawl_id, COUNT(*) AS fetches,
           COUNT(*) FILTER (WHERE error IS NOT NULL AND COALESCE(contains(error.message, 'disabled comments'), false)) AS disabled,
           COUNT(*) FILTER (WHERE error IS NOT NULL AND NOT COALESCE(contains(error.message, 'disabled comments'), false)) AS other_errors,
           CAST(COALESCE(SUM(len(items)), 0) AS BIGINT) AS comments FROM thread_responses GROUP BY crawl_id)
SELECT COALESCE(c.crawl_id, t.crawl_id) AS crawl_id, COALESCE(charts, 0) AS charts, COALESCE(failed_charts, 0) AS failed_charts,
       COALESCE(chart_items, 0) AS chart_items, COALESCE(fetches, 0) AS fetches, COALESCE(disabled, 0) AS disabled,
       COALESCE(other_errors, 0) AS other_errors, COALESCE(comments, 0) AS comments
FROM c FULL OUTER JOIN t ON c.crawl_id = t.crawl_id"""


def harvested_records(spark: SparkSession, folder: str, regions: Iterable[str] = ("IT",), n_videos: int = 10, n_threads: int = 100) -> DataFrame:
    """Comment records of the kept chart items and threads (not yet published)."""
    return harvest.harvest_comments(charts(spark, folder), threads(spark, folder), regions, n_videos, n_threads)


def publish_harvest(records: DataFrame, out: str) -> str:
    """Write each record as one JSON object of videoId, videoTitle, created_at and comment.

    The lines go to a new version folder under ``out`` (null fields omitted),
    published when complete; the folder is returned.
    """
    doc = to_json_documents("videoId", "videoTitle", "created_at", "comment")
    return write_version(records.select(doc.alias("value")), out, "text")


def harvest_trending_comments(
    spark: SparkSession, folder: str, regions: Iterable[str] = ("IT",), n_videos: int = 10, n_threads: int = 100, out: str | None = None
) -> DataFrame:
    """Harvest comment records from saved responses and publish them as JSON lines.

    The records are computed once into a table under the job folder; the
    JSON lines are written from that table to ``out`` (by default beside
    it), and the table is returned.
    """
    base = job_dir(spark, "harvest_trending_comments", table_path(folder, "chart_responses"), table_path(folder, "thread_responses"), ",".join(regions))
    records = harvested_records(spark, folder, regions, n_videos, n_threads)
    stored = spark.read.parquet(write_version(records, f"{base}/records"))
    publish_harvest(stored, out or f"{base}/json")
    return stored


HARVEST_TRENDING_COMMENTS_SQL = f"""SELECT c.response_id AS chart_response_id, c.position, t.response_id AS thread_response_id,
    t.position AS thread_position, t.crawl_id, t.region, t.videoId, c.item.snippet.title AS videoTitle,
    t.item.snippet.topLevelComment.snippet.publishedAt AS created_at, t.item.snippet.topLevelComment.snippet.textDisplay AS comment
FROM {_THREAD_ITEMS} t JOIN {_CHART_ITEMS} c
  ON t.crawl_id = c.crawl_id AND t.region = c.region AND t.videoId = c.item.id
WHERE c.region IN ('IT') AND c.position < 10 AND t.position < 100 AND c.error IS NULL AND t.error IS NULL"""
