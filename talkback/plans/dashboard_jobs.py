"""The aggregations behind the sentiment dashboard.

The dashboard shows the last fifteen minutes of scored comments: overall
totals, each video's positive and negative shares, a per-minute timeline
and the most frequent words split by predicted sentiment.  All panels come
from one materialised set of scored rows and are returned as one long
table keyed by ``(panel, key)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback.functions.shares import sentiment_percentages
from talkback.functions.text import words
from talkback.operators import model as sentiment
from talkback.operators.recent import recent_rows
from talkback.plans.inputs import decoded_comments, with_text
from talkback.plans.model_jobs import sentiment_model
from talkback.session import materialize

PANEL_COLUMNS = ("panel", "key", "positive_comments", "negative_comments", "comments", "positive_percentage", "negative_percentage")


def _panel(df: DataFrame, name: str, key: F.Column) -> DataFrame:
    counts = df.groupBy(key.alias("key")).agg(
        F.count_if(F.col("prediction") == 1.0).alias("positive_comments"),
        F.count_if(F.col("prediction") == 0.0).alias("negative_comments"),
        F.count(F.lit(1)).alias("comments"),
    )
    return sentiment_percentages(counts).select(F.lit(name).alias("panel"), *PANEL_COLUMNS[1:])


def dashboard_panels(spark: SparkSession, folder: str, now=None, minutes: int = 15, top_terms: int = 20) -> DataFrame:
    """Totals, per-video shares, per-minute timeline and top words of the last ``minutes``.

    Panels ``total`` (key ``all``), ``video`` (key: video id), ``minute``
    (key: ``yyyy-MM-dd'T'HH:mm``) and ``term`` (key: a word, the
    ``top_terms`` words held by most comments; counts are comments holding
    the word).
    """
    recent = with_text(recent_rows(decoded_comments(spark, folder), now, minutes)).where(F.col("videoId").isNotNull())
    scored = sentiment.score(sentiment_model(spark, folder), recent.select("created_at", "videoId", "comment"))
    scored = materialize(scored.select("created_at", "videoId", "comment", "prediction"))
    total = _panel(scored, "total", F.lit("all"))
    video = _panel(scored, "video", F.col("videoId"))
    minute = _panel(scored, "minute", F.date_format(F.date_trunc("minute", "created_at"), "yyyy-MM-dd'T'HH:mm"))
    terms = scored.select(F.explode(F.array_distinct(words("comment"))).alias("_term"), "prediction")
    term = _panel(terms, "term", F.col("_term")).orderBy(F.desc("comments"), F.asc("key")).limit(int(top_terms))
    return total.unionByName(video).unionByName(minute).unionByName(term)
