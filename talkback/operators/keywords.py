"""Words that set each video's comments apart from those of other videos."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talkback.functions.text import words
from talkback.operators.features import stop_words
from talkback.session import materialize

#: Scores that agree in so many significant digits are equal.
SCORE_DIGITS = 9


def significant(value: F.Column, digits: int = SCORE_DIGITS) -> F.Column:
    """``value`` rounded to a number of significant digits, for comparisons that ignore rounding errors."""
    return F.format_string(f"%.{digits - 1}e", value).cast("double")


def video_terms(comments: DataFrame, stop: list[str] | None = None) -> DataFrame:
    """``(videoId, term, comments)``: the video's comments that hold the word, stop words left out.

    Comments without any such word have a null term.
    """
    listed = F.array(*map(F.lit, stop_words() if stop is None else stop)).cast("array<string>")
    terms = comments.where("videoId IS NOT NULL").select("videoId", F.explode_outer(F.array_except(words("comment"), listed)).alias("term"))
    return terms.groupBy("videoId", "term").agg(F.count(F.lit(1)).alias("comments"))


def video_keywords(comments: DataFrame, k: int = 10, stop: list[str] | None = None) -> DataFrame:
    """Each video's ``k`` words of highest score: its comments with the word, times how rare the word is among videos.

    The counts are small next to the comments, and each task ranks what it
    holds of a video before only its first ``k`` words are shuffled.
    """
    counts = materialize(video_terms(comments.where("comment IS NOT NULL"), stop))
    n = counts.select("videoId").distinct().count()
    spread = counts.groupBy("term").agg(F.count(F.lit(1)).alias("videos"))
    score = F.col("comments") * F.log((F.lit(n) + 1.0) / (F.col("videos") + 1))
    scored = counts.join(spread, "term").select("videoId", "term", "comments", "videos", score.alias("score"))
    first = Window.partitionBy("videoId").orderBy(F.desc("_order"), "term")
    ranked = scored.withColumn("_order", significant(F.col("score"))).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= int(k))
    return ranked.select("videoId", F.col("rank").cast("int").alias("rank"), "term", "comments", "videos", "score")
