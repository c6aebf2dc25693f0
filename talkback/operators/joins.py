"""Joins whose strategy depends on a checked size.

A side is broadcast only after measuring its rows and bytes against
bounds; beyond them the join shuffles on its keys (with hot keys split
out where the per-key sizes are known, else left to adaptive execution).
Callers pass a side that is cheap to measure (materialised, or a small
aggregate).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkback.functions.network import ipv4_number
from talkback.session import materialize

#: Largest row count that is broadcast.
DEFAULT_BROADCAST_ROWS = 1_000_000
#: Largest measured size, in bytes, that is broadcast.
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
#: Tasks over which a hot prefix is spread when its ranges cannot be broadcast.
SALTS = 32


def _row_bytes(df: DataFrame) -> F.Column:
    """Bytes of one row: UTF-8 length of string columns, 8 per other column."""
    parts = [F.coalesce(F.octet_length(F.col(f.name)), F.lit(0)) if isinstance(f.dataType, T.StringType) else F.lit(8) for f in df.schema.fields]
    total = F.lit(0)
    for p in parts:
        total = total + p
    return total.cast("bigint")


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes (one aggregate)."""
    r = df.agg(F.count(F.lit(1)).alias("n"), F.sum(_row_bytes(df)).alias("b")).first()
    return r["n"] <= max_rows and (r["b"] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its measured rows and bytes are within bounds, else ``df``."""
    return F.broadcast(df) if fits_broadcast(df, max_rows, max_bytes) else df


def ranges_by_prefix(ranges: DataFrame, start: str = "ip_start", end: str = "ip_end", bits: int = 16) -> DataFrame:
    """One row per range and covered ``bits``-bit address prefix.

    Turning a range lookup into an equi-join on the prefix lets Spark hash
    or broadcast the join instead of planning a nested loop.
    """
    step = 1 << (32 - bits)
    return ranges.withColumn(
        "_prefix", F.explode(F.sequence(F.floor(F.col(start) / step).cast("bigint"), F.floor(F.col(end) / step).cast("bigint")))
    )


def has_overlaps(ranges: DataFrame, start: str = "ip_start", end: str = "ip_end", bits: int = 16) -> bool:
    """Whether any two ranges share an address.

    Ranges are spread over the address prefixes they cover; within each
    prefix, sorted by start, a range overlaps an earlier one exactly when
    its start is at most the largest end seen before it.  Each window holds
    one prefix's ranges (at most 65,536 when disjoint) and no pairs of
    ranges are generated.
    """
    spread = ranges_by_prefix(ranges.select(F.col(start).alias("_s"), F.col(end).alias("_e")), "_s", "_e", bits)
    before = Window.partitionBy("_prefix").orderBy("_s", "_e").rowsBetween(Window.unboundedPreceding, -1)
    clash = spread.withColumn("_prev_end", F.max("_e").over(before)).where(F.col("_s") <= F.col("_prev_end"))
    return len(clash.take(1)) > 0


def _range_join(probe: DataFrame, expanded: DataFrame, number_col: str) -> DataFrame:
    cond = (F.col("_probe") == F.col("_prefix")) & F.col(number_col).between(F.col("_lo"), F.col("_hi"))
    return probe.join(expanded, cond, "left")


def _with_null_ranges(probe: DataFrame, expanded: DataFrame) -> DataFrame:
    """``probe`` with the range columns present and null (no range can match)."""
    return probe.select("*", *[F.lit(None).cast(f.dataType).alias(f.name) for f in expanded.schema.fields])


def _split_hot_prefixes(probe: DataFrame, expanded: DataFrame, number_col: str, max_broadcast_rows: int, hot_share: float) -> DataFrame:
    """Range join without a broadcast of every range, safe against hot prefixes.

    Addresses that are invalid never meet the shuffle.  There are at most
    65,536 prefixes, so counting events per prefix gives a small table; the
    prefixes holding more than ``hot_share`` of the events (at most
    ``1/hot_share``) take a broadcast join with their own ranges, or a salted
    one when those exceed the bounds; only the other events are shuffled by prefix.
    """
    known = probe.where(F.col("_probe").isNotNull())
    unknown = _with_null_ranges(probe.where(F.col("_probe").isNull()), expanded)
    per_prefix = materialize(known.groupBy("_probe").agg(F.count(F.lit(1)).alias("_n")))
    total = per_prefix.agg(F.sum("_n").alias("t")).first()["t"] or 0
    hot = per_prefix.where(F.col("_n") > F.lit(total * hot_share)).select(F.col("_probe").alias("_prefix"))
    hot_ranges = expanded.join(F.broadcast(hot), "_prefix", "left_semi")
    hot_keys = F.broadcast(hot.select(F.col("_prefix").alias("_probe")))
    hot_rows = known.join(hot_keys, "_probe", "left_semi")
    if fits_broadcast(hot_ranges, max_broadcast_rows):
        hot_rows = _range_join(hot_rows, F.broadcast(hot_ranges), number_col)
    else:
        # Each hot prefix is spread over SALTS tasks by address, with its ranges once in each.
        spread = hot_ranges.withColumn("_prefix", F.explode(F.transform(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda k: F.col("_prefix") * SALTS + k)))
        salted = hot_rows.withColumn("_probe", F.col("_probe") * SALTS + F.pmod(F.xxhash64(number_col), F.lit(SALTS)))
        hot_rows = _range_join(salted, spread, number_col)
    cold_ranges = expanded.join(F.broadcast(hot), "_prefix", "left_anti")
    cold_rows = _range_join(known.join(hot_keys, "_probe", "left_anti"), cold_ranges, number_col)
    return hot_rows.unionByName(cold_rows).unionByName(unknown)


def locate(
    events: DataFrame,
    number_col: str,
    ranges: DataFrame,
    fields: tuple[str, ...] = ("country", "city"),
    key: str | None = None,
    start: str = "ip_start",
    end: str = "ip_end",
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_share: float = 0.001,
) -> DataFrame:
    """Attach ``fields`` of the range holding ``number_col`` (nulls when none does).

    Ranges are spread over their 16-bit prefixes and joined on the prefix
    plus the range test: broadcast when the spread table fits the bounds,
    else with hot prefixes split out (see :func:`_split_hot_prefixes`).
    When ranges overlap, the one with the greatest start wins; that needs a
    unique ``key`` on ``events`` to regroup the matches.  Disjoint ranges
    (checked) need no regrouping.
    """
    step = 1 << 16
    expanded = ranges_by_prefix(ranges.select(start, end, *fields), start, end).withColumnRenamed(start, "_lo").withColumnRenamed(end, "_hi")
    for f in fields:
        expanded = expanded.withColumnRenamed(f, f"_r_{f}")
    probe = events.withColumn("_probe", F.floor(F.col(number_col) / step).cast("bigint"))
    if fits_broadcast(expanded, max_broadcast_rows):
        joined = _range_join(probe, F.broadcast(expanded), number_col)
    else:
        joined = _split_hot_prefixes(probe, expanded, number_col, max_broadcast_rows, hot_share)
    if key is not None and has_overlaps(ranges, start, end):
        best = F.max_by(F.struct(*[F.col(f"_r_{f}").alias(f) for f in fields]), F.col("_lo"))
        others = [c for c in events.columns if c != key]
        grouped = joined.groupBy(key).agg(*[F.first(c, ignorenulls=False).alias(c) for c in others], best.alias("_best"))
        return grouped.select(*events.columns, *[F.col(f"_best.{f}").alias(f) for f in fields])
    return joined.select(*events.columns, *[F.col(f"_r_{f}").alias(f) for f in fields])


def enrich_ip_location(
    events: DataFrame, ranges: DataFrame, ip_col: str = "ip", key: str | None = None, fields: tuple[str, ...] = ("country", "city")
) -> DataFrame:
    """Add the location ``fields`` of the range holding each event's dotted IPv4 address.

    Invalid, missing or uncovered addresses get nulls.
    """
    numbered = events.withColumn("_ip_number", ipv4_number(ip_col))
    located = locate(numbered, "_ip_number", ranges, fields, key=key)
    return located.drop("_ip_number")


def skew_safe_join(
    big: DataFrame,
    small: DataFrame,
    keys: list[str],
    weight: F.Column,
    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_share: float = 0.001,
) -> DataFrame:
    """Inner-join a per-key table ``small`` onto ``big``, safe against hot keys.

    ``small`` should be materialised; ``weight`` is its column of ``big``
    rows per key.  When ``small`` fits the broadcast bound it is broadcast.
    Otherwise the keys holding more than ``hot_share`` of all rows (at most
    ``1/hot_share`` keys, a proven bound) are broadcast-joined, and only the
    remaining rows are shuffled on the keys, so no task receives a hot key.
    """
    if fits_broadcast(small, max_broadcast_rows):
        return big.join(F.broadcast(small), keys, "inner")
    total = small.agg(F.sum(weight).alias("t")).first()["t"] or 0
    hot = small.where(weight > F.lit(total * hot_share))
    hot_keys = F.broadcast(hot.select(*keys))
    hot_rows = big.join(F.broadcast(hot), keys, "inner")
    cold_rows = big.join(hot_keys, keys, "left_anti").join(small.join(hot_keys, keys, "left_anti"), keys, "inner")
    return hot_rows.unionByName(cold_rows)
