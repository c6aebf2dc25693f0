"""Per-video sentiment figures, term counts and distinct-text estimates.

Every aggregate here groups with partial (map-side) aggregation, so a video
or word that holds a third of all rows is pre-counted in every task before
the shuffle.  Distinct counts shuffle on (group, value) first, spreading a
hot group over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkback.functions.shares import sentiment_percentages
from talkback.functions.text import words
from talkback.operators.joins import DEFAULT_BROADCAST_ROWS, skew_safe_join
from talkback.session import materialize



def video_counts(scored: DataFrame, keys: Sequence[str] = ("videoId",), prediction: str = "prediction") -> DataFrame:
    """Per group: rows predicted 1.0 as ``positive_comments`` and 0.0 as ``negative_comments``."""
    return scored.groupBy(*keys).agg(
        F.count_if(F.col(prediction) == 1.0).alias("positive_comments"),
        F.count_if(F.col(prediction) == 0.0).alias("negative_comments"),
    )


def positive_counts(scored: DataFrame, keys: Sequence[str] = ("videoId",), prediction: str = "prediction") -> DataFrame:
    """Per group: rows predicted 1.0 as ``positive_comments`` (0 when none)."""
    return video_counts(scored, keys, prediction).select(*keys, "positive_comments")


def negative_counts(scored: DataFrame, keys: Sequence[str] = ("videoId",), prediction: str = "prediction") -> DataFrame:
    """Per group: rows predicted 0.0 as ``negative_comments`` (0 when none)."""
    return video_counts(scored, keys, prediction).select(*keys, "negative_comments")


def video_shares(scored: DataFrame, keys: Sequence[str] = ("videoId",), prediction: str = "prediction") -> DataFrame:
    """Per group: the two counts and their unrounded percentages."""
    return sentiment_percentages(video_counts(scored, keys, prediction))


def attach_video_counts(
    scored: DataFrame,
    keys: Sequence[str] = ("videoId",),
    prediction: str = "prediction",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Put the group's counts and percentages on every scored row.

    Rows with a null key find no group and are dropped.  The per-group table
    is computed once and written to the shared folder, then size-checked
    and broadcast when small; otherwise hot videos are broadcast-joined and
    only the other rows are shuffled on the keys (see
    :func:`talkback.operators.joins.skew_safe_join`).
    ``scored`` should be materialised (or cheap to recompute) since it is
    read twice.  A caller that already holds the per-group table (for
    example cached within a micro-batch) passes it as ``counts``.
    """
    if counts is None:
        counts = materialize(video_shares(scored.where(_keys_present(keys)), keys, prediction))
    weight = F.col("positive_comments") + F.col("negative_comments")
    return skew_safe_join(scored.where(_keys_present(keys)), counts, list(keys), weight, max_broadcast_rows)


def _keys_present(keys: Sequence[str]) -> F.Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def term_counts(df: DataFrame, text: str = "comment", k: int | None = None) -> DataFrame:
    """Rows holding each word at least once; with ``k``, the top ``k`` by count then word."""
    terms = df.where(F.col(text).isNotNull()).select(F.explode(F.array_distinct(words(text))).alias("term"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("comments"))
    if k is None:
        return counts
    return counts.orderBy(F.desc("comments"), F.asc("term")).limit(int(k))


def top_terms(df: DataFrame, text: str = "comment", k: int = 100) -> DataFrame:
    """The ``k`` most frequent words with their counts and 1-based rank.

    Counts are exact (an estimate with zero error): partial aggregation
    keeps the shuffle to one row per distinct word and task, and the top-k
    is a distributed ``takeOrdered``.
    """
    top = term_counts(df, text, k)
    return top.select("term", "comments", F.row_number().over(_rank_window()).cast("int").alias("rank"))


def _rank_window():
    return Window.orderBy(F.desc("comments"), F.asc("term"))


def _texts_by_digest(rows: DataFrame, key: str, text: str) -> DataFrame:
    """Distinct texts per key, told apart by a 128-bit digest; null texts do not count.

    The distinct (key, digest) pairs are spread over all tasks before they
    are counted, so no task meets all texts of a hot key.
    """
    pairs = rows.where(F.col(text).isNotNull()).select(key, F.xxhash64(text).alias("_h1"), F.xxhash64(F.lit(1), F.reverse(text)).alias("_h2")).distinct()
    return pairs.groupBy(key).agg(F.count(F.lit(1)).alias("distinct_comments"))


def distinct_texts_per_video(messages: DataFrame, key: str = "videoId", text: str = "comment") -> DataFrame:
    """Per video: message count and number of distinct texts, counted one way at every size."""
    rows = messages.where(F.col(key).isNotNull())
    counts = rows.groupBy(key).agg(F.count(F.lit(1)).alias("messages"))
    distinct = _texts_by_digest(rows, key, text)
    return counts.join(distinct, key, "left").select(key, "messages", F.coalesce("distinct_comments", F.lit(0)).cast("bigint").alias("distinct_comments"))


def top_videos_by_messages(messages: DataFrame, key: str = "videoId", text: str = "comment", k: int = 10) -> DataFrame:
    """The ``k`` videos with most messages, with exact distinct texts and 1-based rank.

    Messages are counted first; only the chosen videos' texts are compared.
    """
    rows = messages.where(F.col(key).isNotNull())
    top = rows.groupBy(key).agg(F.count(F.lit(1)).alias("messages")).orderBy(F.desc("messages"), F.asc(key)).limit(int(k))
    distinct = _texts_by_digest(rows.join(F.broadcast(top.select(key)), key, "left_semi"), key, text)  # k rows
    found = top.join(distinct, key, "left").withColumn("distinct_comments", F.coalesce("distinct_comments", F.lit(0)))
    return found.select(key, "messages", "distinct_comments", F.row_number().over(Window.orderBy(F.desc("messages"), F.asc(key))).cast("int").alias("rank"))
