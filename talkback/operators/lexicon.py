"""Lexicon sentiment: sum word weights, label by sign, no training step.

A lexicon of bounded size (checked) becomes one literal map and the score
one projection over the word array, so scoring needs no shuffle and works
on streams.  Looking a word up in a literal map scans its keys, so only
small lexicons are inlined; a larger one is broadcast-joined to the
exploded words (only matched words reach the shuffle that sums them per
row) and the sums are joined back by row key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talkback.functions.text import words
from talkback.operators.joins import fits_broadcast

#: Largest lexicon that is inlined into the plan as a literal map.
MAX_INLINE_TERMS = 1_000
#: Exact type of weights and their sums.
_WEIGHT = "decimal(28,10)"
#: Tasks over which one word of a lexicon too large to broadcast is spread.
SALTS = 32


def sentiment_label(score: Column) -> Column:
    """``positive`` above 0, ``negative`` below 0, else ``neutral``."""
    return F.when(score > 0, F.lit("positive")).when(score < 0, F.lit("negative")).otherwise(F.lit("neutral"))


def lexicon_scores(
    df: DataFrame,
    lexicon: DataFrame,
    text: str = "comment",
    keys: Sequence[str] | None = None,
    max_inline_terms: int = MAX_INLINE_TERMS,
    matches: str | None = None,
) -> DataFrame:
    """Add ``score`` (sum of matched word weights, repeats counted; 0 when none) and ``sentiment``.

    Words are lower-cased runs of letters and digits.  Weights are summed as
    decimals, so the order of words does not matter.  ``matches`` names a
    column for the number of matched words.  ``keys`` (a unique row key) is
    needed only for lexicons too large to inline, which also need a bounded
    ``df``: streams score such lexicons within each micro-batch.
    """
    weights = lexicon.where(F.col("term").isNotNull()).groupBy("term").agg(F.sum(F.col("weight").cast(_WEIGHT)).cast(_WEIGHT).alias("weight"))
    rows = weights.limit(max_inline_terms + 1).collect()
    if len(rows) <= max_inline_terms:
        none = F.lit(0).cast(_WEIGHT)
        table = F.create_map(*[x for r in rows for x in (F.lit(r["term"]), F.lit(r["weight"]).cast(_WEIGHT))]) if rows else F.create_map(F.lit(""), none)
        found = F.filter(F.transform(words(text), lambda w: F.try_element_at(table, w)), lambda w: w.isNotNull())
        total = lambda found: F.coalesce(F.aggregate(found, none, lambda acc, w: (acc + w).cast(_WEIGHT)), none)
        scored = df.withColumn("_found", found)
        scored = scored.withColumn("score", total(F.col("_found")).cast("double"))
        if matches:
            scored = scored.withColumn(matches, F.coalesce(F.size("_found"), F.lit(0)).cast("bigint"))
        scored = scored.drop("_found")
    else:
        if not keys:
            raise ValueError("a lexicon this large needs a unique row key to regroup scores")
        spread = df.select(*keys, F.explode(words(text)).alias("_w"))
        terms = weights.withColumnRenamed("term", "_w")
        if fits_broadcast(terms):
            # Only matched words reach the shuffle that sums them per row.
            matched = spread.join(F.broadcast(terms), "_w", "inner").withColumn("_n", F.lit(1))
        else:
            # A common word would send all its rows to one task; a salt taken from the row key spreads
            # each word over SALTS tasks, and every lexicon row is repeated once per salt.
            counted = spread.groupBy(*keys, "_w").agg(F.count(F.lit(1)).alias("_n"))
            salt = F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(SALTS))
            salted_terms = terms.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
            matched = counted.withColumn("_salt", salt).join(salted_terms, ["_w", "_salt"], "inner")
        sums = matched.groupBy(*keys).agg(F.sum(F.col("weight") * F.col("_n")).alias("score"), F.sum("_n").alias("_matches"))
        scored = df.join(sums, list(keys), "left").withColumn("score", F.coalesce(F.col("score").cast("double"), F.lit(0.0)))
        if matches:
            scored = scored.withColumn(matches, F.coalesce("_matches", F.lit(0)).cast("bigint"))
        scored = scored.drop("_matches")
    return scored.withColumn("sentiment", sentiment_label(F.col("score")))
