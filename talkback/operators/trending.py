"""What saved charts say about each video: how widely it trended and how its views grew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_number(text: F.Column) -> F.Column:
    """Text of ASCII digits only as a number, null if it is anything else or too large."""
    return F.when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))


def charted_videos(charts: DataFrame) -> DataFrame:
    """One row per charted video, over all regions and crawls.

    A video's items are ordered by the time of their response, its id, and
    from the lowest place of a chart up.  First and last values are the least
    and the greatest under that order, so partial results of every task merge
    and no task sees all items of a video.
    """
    fields = F.arrays_zip(F.col("items.id").alias("id"), F.col("items.snippet.title").alias("title"), F.col("items.statistics.viewCount").alias("views"))
    items = charts.select("response_id", "crawl_id", "region", "fetched_at", F.posexplode(fields).alias("position", "item")).where("item.id IS NOT NULL")
    order = F.struct("fetched_at", "response_id", (-F.col("position")).alias("place"))
    views = whole_number(F.col("item.views"))
    seen = F.when(views.isNotNull(), F.struct(order.alias("order"), views.alias("views")))
    return items.groupBy(F.col("item.id").alias("videoId")).agg(
        F.max(F.struct(order.alias("order"), F.col("item.title").alias("title")))["title"].alias("videoTitle"),
        F.count_distinct("crawl_id").alias("crawls"),
        F.count_distinct(F.upper("region")).alias("regions"),
        (F.min("position") + 1).cast("int").alias("best_rank"),
        F.min(seen)["views"].alias("first_views"),
        F.max(seen)["views"].alias("last_views"),
    )


def with_comment_figures(videos: DataFrame, counts: DataFrame) -> DataFrame:
    """``videos`` with their number of comments, of either kind, and the positive share; zeros and no share without any."""
    joined = videos.join(counts, "videoId", "left").fillna(0, ["positive_comments", "negative_comments"])
    total = F.col("positive_comments") + F.col("negative_comments")
    return joined.select(
        *videos.columns, total.alias("comments"), "positive_comments", "negative_comments",
        (F.try_divide(F.col("positive_comments").cast("double"), total) * 100).alias("positive_percentage"),
    )
