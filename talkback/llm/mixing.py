"""Mixing sources to target weights by temperature.

Each source's share of tokens is raised to a common exponent: 1 leaves the
shares as they are, 0 makes them equal.  The exponent is found by bisection,
to keep a limit of repetition or to meet an entropy.  Weights become passes
over each source: a pass is a pseudo-random permutation of its documents, and
the last pass ends where the source's budget of tokens does.  The source that
needs least is passed once, so every document occurs.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback.llm.columns import words_of
from talkback.session import materialize, table_path

#: Exponents tried in one job, and jobs; each job narrows the range GRID times.
GRID, ROUNDS = 32, 4
#: Bits of a document's draw that number the parts in which a source's tokens are summed.
PART_BITS = 12


def _source() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit(""))


def _draw(number: Column, seed: int) -> Column:
    """Place of a document in the permutation of pass ``number``: 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", number.cast("long"), F.lit(seed)), 1)


def temperature(sizes: DataFrame, repeats: float, entropy: float | None) -> tuple[float, float]:
    """(exponent, log of the largest source's share) for ``sizes`` (source, tokens).

    With ``entropy`` (in nats), the largest exponent whose weights reach it,
    or 0; otherwise the least exponent that passes no source more than
    ``repeats`` times as often as another.
    """
    total, largest = sizes.agg(F.sum("tokens"), F.max("tokens")).first()
    if not total:
        return 1.0, 0.0
    share = F.log(F.col("tokens") / F.lit(total))
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / GRID for k in range(GRID + 1)]
        powers = sizes.select(share.alias("share"), F.explode(F.array(*map(F.lit, tried))).alias("t")).withColumn("power", F.exp(F.col("share") * F.col("t")))
        sums = powers.groupBy("t").agg(F.sum("power").alias("z"), F.sum(F.col("power") * F.col("share")).alias("m"), F.min("share").alias("least"))
        # Both the entropy and the spread of passes fall as the exponent grows.
        if entropy is None:
            met = [r.t for r in sums.collect() if (1 - r.t) * (log(largest / total) - r.least) <= log(repeats)]
            high = min(met, default=high)
            low = max([t for t in tried if t < high], default=high)
        else:
            met = [r.t for r in sums.collect() if log(r.z) - r.t * r.m / r.z >= entropy]
            low = max(met, default=low)
            high = min([t for t in tried if t > low], default=low)
    return (high if entropy is None else low), log(largest / total)


def mixed(docs: DataFrame, repeats: float = 2.0, entropy: float | None = None, seed: int = 0) -> DataFrame:
    """``docs`` (doc_id, text, source, ...) once for each pass, with pass_no, weight and position.

    weight is the source's target share of all tokens.  Sorting by position
    (0 to 1) gives the mixture, in which any stretch has about the target
    weights.  Tokens are words, one at least for each document; null and
    empty sources are one source.  Rows that share a source and doc_id are
    drawn together.  Columns named pass_no, weight or position are replaced.
    """
    spark = docs.sparkSession
    narrow = materialize(docs.select(_source().alias("source"), F.col("doc_id").cast("long").alias("doc_id"), F.greatest(F.size(words_of(F.col("text").cast("string"))), F.lit(1)).cast("long").alias("tokens")))
    sizes = materialize(narrow.groupBy("source").agg(F.sum("tokens").alias("tokens")))
    exponent, top = temperature(sizes, repeats, entropy)
    total = sizes.agg(F.sum("tokens")).first()[0] or 1
    share = F.log(F.col("tokens") / F.lit(total))
    passes = F.exp((share - top) * (exponent - 1))
    plan = sizes.withColumn("passes", F.greatest(passes, F.lit(1.0))).withColumn("power", F.exp(share * exponent))
    scale = plan.agg(F.sum("power")).first()[0] or 1.0
    plan = plan.select("source", "passes", (F.col("power") / scale).alias("weight"), F.floor("passes").alias("whole"), ((F.col("passes") - F.floor("passes")) * F.col("tokens")).alias("budget"))
    plan = materialize(plan)

    # Where the last pass ends: first the part of the permutation, by sums, then the place within that part.
    last = narrow.join(plan, "source").select("source", "tokens", "budget", _draw(F.col("whole"), seed).alias("draw"))
    last = last.withColumn("part", F.shiftright("draw", 63 - PART_BITS))
    sums = last.groupBy("source", "part").agg(F.sum("tokens").alias("sum"), F.first("budget").alias("budget"))
    in_order = "OVER (PARTITION BY source ORDER BY part ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    ends = sums.withColumn("until", F.expr(f"sum(sum) {in_order}")).where("until > budget AND until - sum <= budget")
    within = last.drop("budget").join(ends.select("source", "part", (F.col("budget") - F.col("until") + F.col("sum")).alias("budget")), ["source", "part"])
    within = within.withColumn("until", F.expr("sum(tokens) OVER (PARTITION BY source, part ORDER BY draw RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"))
    stops = within.groupBy("source").agg(F.min(F.when(F.col("until") > F.col("budget"), F.col("draw"))).alias("stop"))
    plan = materialize(plan.join(stops, "source", "left").select(F.col("source").alias("_source"), F.struct("passes", "weight", "whole", "stop").alias("_plan")))

    docs = docs.drop("pass_no", "weight", "position")
    rows = docs.join(plan, _source() == F.col("_source"))
    partial = _draw(F.col("_plan.whole"), seed) < F.coalesce("_plan.stop", F.lit(0))
    count = F.col("_plan.whole") + partial.cast("long")
    rows = rows.withColumn("pass_no", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
    position = (F.col("pass_no") + _draw(F.col("pass_no"), seed) / F.lit(2.0**63)) / F.ceil("_plan.passes")
    return rows.select(*docs.columns, "pass_no", F.col("_plan.weight").alias("weight"), position.alias("position"))


def mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The passes in which every document takes part, no source passed over twice as often as another."""
    return mixed(spark.read.parquet(table_path(folder, "documents"))).select("doc_id", "source", "pass_no", "weight", "position")


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """``docs`` repeated by their passes and sorted into the mixture's order, with their own columns."""
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", "source")
    return mixed(rows).orderBy("position").select("row.*")
