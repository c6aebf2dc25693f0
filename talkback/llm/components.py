"""Connected components of a links table, without collecting it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkback.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in ``links`` (a, b); component is the least id reachable.

    Alternates two star-forming steps until no link changes: every id's larger
    neighbours, then its smaller ones, are linked to its least neighbour.
    Paths shrink geometrically, so a few rounds suffice; each round is written
    to the shared folder.  Ids of links must not be null.
    """
    links = materialize(_directed(links.select("a", "b")))
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = materialize(_directed(large))
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("s")).select("s.*")
        small = materialize(_directed(small))
        if _digest(small) == _digest(links):
            break
        links = small
    stars = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b")).distinct()


def _directed(links: DataFrame) -> DataFrame:
    """Distinct links from the larger id to the smaller, loops removed."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _digest(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)
