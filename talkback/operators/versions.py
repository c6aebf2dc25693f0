"""Harvested comments by version: the newest copy of each, and when it was seen.

Crawls fetch the same threads again and again.  The newest copy of a comment
is the one of the response fetched last; of responses fetched at one moment,
that with the greatest id; within it, the copy at the lowest position.  Both
steps give the same rows in whatever order, and however often, responses come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def comment_copies(responses: DataFrame) -> DataFrame:
    """``(comment_id, copy, first_seen, last_seen)`` of each fetched comment with an id.

    ``copy`` holds its rank among copies first, then what is kept of it.
    """
    items = responses.select("response_id", "fetched_at", "videoId", F.posexplode("items").alias("position", "item")).where("item.id IS NOT NULL")
    snippet = F.col("item.snippet.topLevelComment.snippet")
    copy = F.struct(
        "fetched_at", "response_id", (-F.col("position")).alias("before"), "videoId",
        snippet["publishedAt"].alias("created_at"), snippet["updatedAt"].alias("updated_at"), snippet["textDisplay"].alias("comment"),
        snippet["likeCount"].alias("likes"), F.col("item.snippet.totalReplyCount").alias("replies"),
    )
    return items.select(F.col("item.id").alias("comment_id"), copy.alias("copy"), F.col("fetched_at").alias("first_seen"), F.col("fetched_at").alias("last_seen"))


def newest_copies(copies: DataFrame) -> DataFrame:
    """One row per comment: its newest copy and the times between which it was seen."""
    return copies.groupBy("comment_id").agg(F.max("copy").alias("copy"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"))


def current_comments(copies: DataFrame) -> DataFrame:
    """The newest copies' fields as columns."""
    fields = ("videoId", "created_at", "updated_at", "comment", "likes", "replies")
    return copies.select("comment_id", *(F.col(f"copy.{f}").alias(f) for f in fields), "first_seen", "last_seen")
