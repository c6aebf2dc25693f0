"""Flattening saved video-API responses into chart items and comments.

A chart response lists videos in chart order; a thread response lists
top-level comments in response order.  Flattening keeps the response's own
columns and each element's 0-based position, so the first ``n`` of a
response is simply ``position < n`` and no ranking window (or shuffle) is
needed.  Null or empty ``items`` give no rows; nothing is de-duplicated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkback.operators.joins import DEFAULT_BROADCAST_ROWS, broadcast_if_small, fits_broadcast, skew_safe_join
from talkback.session import materialize

#: Substring of the error message that means the video has comments turned off.
DISABLED_COMMENTS = "disabled comments"

CHART_COLUMNS = ("response_id", "crawl_id", "region", "fetched_at", "position", "videoId", "videoTitle")
THREAD_COLUMNS = ("response_id", "crawl_id", "region", "videoId", "position", "comment_id", "created_at", "comment")


def _zip_items(fields: dict[str, str], n: int | None) -> F.Column:
    """Array of structs holding only the named item fields, first ``n`` items only.

    Extracting each field as its own array lets Parquet read just those
    nested columns (long texts such as ``textOriginal`` are never read).
    """
    arrays = []
    for name, path in fields.items():
        arr = F.col(f"items.{path}")
        arrays.append((arr if n is None else F.slice(arr, 1, int(n))).alias(name))
    return F.arrays_zip(*arrays)


_CHART_FIELDS = {"videoId": "id", "videoTitle": "snippet.title"}
_THREAD_FIELDS = {
    "comment_id": "id",
    "created_at": "snippet.topLevelComment.snippet.publishedAt",
    "comment": "snippet.topLevelComment.snippet.textDisplay",
}


def flatten_chart(responses: DataFrame, n: int | None = None) -> DataFrame:
    """One row per chart item: ``videoId`` is its id and ``videoTitle`` its title.

    With ``n``, only the first ``n`` items of each response are read.
    """
    exploded = responses.select("response_id", "crawl_id", "region", "fetched_at", F.posexplode(_zip_items(_CHART_FIELDS, n)).alias("position", "item"))
    return exploded.select(
        "response_id", "crawl_id", "region", "fetched_at", F.col("position").cast("int").alias("position"), "item.videoId", "item.videoTitle"
    )


def flatten_threads(responses: DataFrame, n: int | None = None) -> DataFrame:
    """One row per top-level comment; replies are not read.

    ``created_at`` and ``comment`` are the comment's ``publishedAt`` and
    ``textDisplay`` text, unchanged (HTML kept).  With ``n``, only the first
    ``n`` threads of each response are read.
    """
    exploded = responses.select("response_id", "crawl_id", "region", "videoId", F.posexplode(_zip_items(_THREAD_FIELDS, n)).alias("position", "item"))
    return exploded.select(
        "response_id",
        "crawl_id",
        "region",
        "videoId",
        F.col("position").cast("int").alias("position"),
        "item.comment_id",
        "item.created_at",
        "item.comment",
    )


def error_reason(message: F.Column) -> F.Column:
    """``comments_disabled`` when the message holds the disabled-comments text, else ``other``."""
    return F.when(F.coalesce(message.contains(DISABLED_COMMENTS), F.lit(False)), F.lit("comments_disabled")).otherwise(F.lit("other"))


def classify_fetch_errors(responses: DataFrame) -> DataFrame:
    """``(response_id, videoId, code, reason, message)`` for each failed fetch."""
    failed = responses.where(F.col("error").isNotNull())
    return failed.select(
        "response_id",
        "videoId",
        F.col("error.code").alias("code"),
        error_reason(F.col("error.message")).alias("reason"),
        F.col("error.message").alias("message"),
    )


def keep_regions(items: DataFrame, regions: Iterable[str] = ("IT",)) -> DataFrame:
    """Rows whose region equals one of ``regions`` exactly (case and spaces matter)."""
    return items.where(F.col("region").isin(list(regions)))


def top_videos_per_region(responses: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` chart items of every response, ranked by chart position."""
    return flatten_chart(responses, n)


def first_threads_per_video(responses: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` comment threads of every thread response, in response order."""
    return flatten_threads(responses, n)


def attach_video_title(threads: DataFrame, items: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Give each flattened comment the chart item that led to its fetch.

    Inner equi-join on ``crawl_id``, ``region`` and ``videoId``: comments
    without a chart item vanish, and a fetch matched by two chart items
    yields its comments twice.  Chart items are few next to comments, so they
    are broadcast after a size check.  Beyond the bound, comments are counted
    per key and the join splits out keys holding many comments (see
    :func:`talkback.operators.joins.skew_safe_join`).
    """
    keys = ["crawl_id", "region", "videoId"]
    chart = items.select(
        F.col("response_id").alias("chart_response_id"),
        F.col("position").alias("chart_position"),
        *keys,
        "videoTitle",
    ).where(F.col("crawl_id").isNotNull() & F.col("region").isNotNull() & F.col("videoId").isNotNull())
    comments = threads.where(F.col("crawl_id").isNotNull() & F.col("region").isNotNull() & F.col("videoId").isNotNull())
    if fits_broadcast(chart, max_broadcast_rows):
        joined = comments.join(F.broadcast(chart), keys, "inner")
    else:
        weights = materialize(comments.groupBy(*keys).agg(F.count(F.lit(1)).alias("_comments")))
        weighted = chart.join(weights, keys, "inner")
        joined = skew_safe_join(comments, weighted, keys, F.col("_comments"), max_broadcast_rows)
    return joined.select(
        F.col("response_id").alias("thread_response_id"),
        F.col("position").alias("thread_position"),
        "chart_response_id",
        "chart_position",
        "crawl_id",
        "region",
        "videoId",
        "videoTitle",
        "created_at",
        "comment",
    )


def harvest_comments(
    charts: DataFrame,
    threads: DataFrame,
    regions: Iterable[str] | None = ("IT",),
    n_videos: int = 10,
    n_threads: int = 100,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """One comment record per kept chart item and kept thread.

    A kept item is among the first ``n_videos`` of a successful response of
    one of ``regions`` (every region when ``regions`` is None); a kept
    thread is among the first ``n_threads`` of a successful fetch.  Failed
    fetches are skipped and the rest go on.
    """
    items = flatten_chart(charts.where(F.col("error").isNull()), n_videos)
    if regions is not None:
        items = keep_regions(items, regions)
    comments = flatten_threads(threads.where(F.col("error").isNull()), n_threads)
    joined = attach_video_title(comments, items, max_broadcast_rows)
    return joined.select(
        "chart_response_id",
        F.col("chart_position").alias("position"),
        "thread_response_id",
        "thread_position",
        "crawl_id",
        "region",
        "videoId",
        "videoTitle",
        "created_at",
        "comment",
    )


def harvested_comment_counts(responses: DataFrame) -> DataFrame:
    """Per requested video: successful fetches, comments returned and distinct comment ids.

    Fetch and comment totals aggregate the responses directly; distinct ids
    aggregate the exploded ids, which Spark shuffles by (video, id) first so
    that a heavily fetched video is spread over many tasks.
    """
    ok = F.col("items").isNotNull()
    totals = responses.groupBy("videoId").agg(
        F.count_if(ok).alias("fetches"),
        F.coalesce(F.sum(F.when(ok, F.size("items.id"))), F.lit(0)).cast("bigint").alias("comments"),
    )
    ids = responses.where(ok).select("videoId", F.explode("items.id").alias("cid")).where(F.col("cid").isNotNull())
    distinct = ids.groupBy("videoId").agg(F.count_distinct("cid").alias("distinct_comments"))
    joined = totals.join(distinct, totals["videoId"].eqNullSafe(distinct["videoId"]), "left")
    return joined.select(
        totals["videoId"],
        "fetches",
        "comments",
        F.coalesce(F.col("distinct_comments"), F.lit(0)).cast("bigint").alias("distinct_comments"),
    )


def fetch_error_counts(errors: DataFrame) -> DataFrame:
    """Failed fetches per reason: responses and distinct videos."""
    return errors.groupBy("reason").agg(F.count(F.lit(1)).alias("responses"), F.count_distinct("videoId").alias("videos"))


def videos_in_many_regions(responses: DataFrame, n: int = 10) -> DataFrame:
    """Videos in the top ``n`` of two or more regions of one crawl."""
    top = top_videos_per_region(responses, n).where(F.col("videoId").isNotNull())
    agg = top.groupBy("crawl_id", "videoId").agg(F.count_distinct("region").alias("regions"), F.min("position").alias("best_position"))
    return agg.where(F.col("regions") >= 2).select("crawl_id", "videoId", F.col("regions").cast("bigint"), "best_position")


def latest_chart_per_region(responses: DataFrame, n: int = 10, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Each region's most recent non-empty chart, its first ``n`` items.

    Latest means greatest ``fetched_at``, ties broken by greatest
    ``response_id``.  The choice is one small aggregate per region, joined
    back to the responses to read only the chosen charts' items.
    """
    usable = responses.where(F.col("region").isNotNull() & (F.size("items.id") > 0))
    chosen = usable.groupBy("region").agg(F.max(F.struct("fetched_at", "response_id")).alias("_m")).select(F.col("_m.response_id").alias("_rid"))
    chosen = broadcast_if_small(chosen, max_broadcast_rows)
    picked = usable.join(chosen, F.col("response_id") == F.col("_rid"), "left_semi")
    flat = flatten_chart(picked, n)
    return flat.select("region", "position", "response_id", "fetched_at", "videoId", "videoTitle")


def crawl_fetch_summary(charts: DataFrame, threads: DataFrame) -> DataFrame:
    """Per crawl: chart and comment fetches, failures, and items returned."""
    c = charts.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("charts"),
        F.count_if(F.col("error").isNotNull()).alias("failed_charts"),
        F.coalesce(F.sum(F.when(F.col("items").isNotNull(), F.size("items.id"))), F.lit(0)).cast("bigint").alias("chart_items"),
    )
    failed = F.col("error").isNotNull()
    disabled = failed & F.coalesce(F.col("error.message").contains(DISABLED_COMMENTS), F.lit(False))
    t = threads.groupBy("crawl_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(disabled).alias("disabled"),
        F.count_if(failed & ~disabled).alias("other_errors"),
        F.coalesce(F.sum(F.when(F.col("items").isNotNull(), F.size("items.id"))), F.lit(0)).cast("bigint").alias("comments"),
    )
    j = c.join(t, c["crawl_id"].eqNullSafe(t["crawl_id"]), "full_outer")
    zero = F.lit(0).cast("bigint")
    return j.select(
        F.coalesce(c["crawl_id"], t["crawl_id"]).alias("crawl_id"),
        *[F.coalesce(F.col(n), zero).alias(n) for n in ("charts", "failed_charts", "chart_items", "fetches", "disabled", "other_errors", "comments")],
    )
