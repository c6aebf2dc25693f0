"""Positive and negative shares of a video's comments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sentiment_percentages(
    df: DataFrame,
    positive: str = "positive_comments",
    negative: str = "negative_comments",
    names: tuple[str, str] = ("positive_percentage", "negative_percentage"),
) -> DataFrame:
    """Add ``pos/(pos+neg)*100`` and ``neg/(pos+neg)*100`` as unrounded doubles.

    The division comes before the multiplication, and a video with no
    comments gets nulls instead of a division error.
    """
    total = F.col(positive) + F.col(negative)
    return df.withColumn(names[0], (F.try_divide(F.col(positive).cast("double"), total) * 100).cast("double")).withColumn(
        names[1], (F.try_divide(F.col(negative).cast("double"), total) * 100).cast("double")
    )
