"""Filter interaction audit: what each quality filter removes, in every order of the filters.

Each part's documents are cut into ranges of ids, and each range keeps one
sorted posting list of failing ids per filter.  Where a filter's list meets
another's is found by galloping: the other list is skipped in doubling
strides.  From these meetings follows, for every set of filters that ran
before, how many ids a filter still removes; the sizes are summed over the
ranges, and every order of the filters is read off those sums.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from talkback.llm.words import prefix_hashes, span_hashes, text_chunks, word_spans
from talkback.session import materialize, table_path

#: The filters: few words, repetitive, shouting, markup signs, copy of an earlier text.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT, SIGNS = 200, 50, 3, b"#$%&*|"
#: Ids that look for their places in another list together.
BLOCK = 256

_SIGNS = np.isin(np.arange(256), np.frombuffer(SIGNS, np.uint8))
_SETS = np.arange(1 << len(FILTERS))


def _text_fails(column: pa.Array) -> np.ndarray:
    """Bits 0 to 3: which of the filters A to D each text fails."""
    fails = [np.zeros(0, np.int32)]
    for _, data, offsets in text_chunks(column):
        per_text = lambda marks: np.diff(np.concatenate(([0], np.cumsum(marks)))[offsets])
        starts, ends, first = word_spans(data, offsets)
        words = np.diff(first)
        owner = np.repeat(np.arange(len(words)), words)
        hashes = span_hashes(prefix_hashes(data), starts, ends)
        order = np.lexsort((hashes, owner))
        hashes = hashes[order]
        new = np.ones(len(hashes), bool)  # owner is sorted, and stays so
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        distinct = np.bincount(owner[new], minlength=len(words))
        points, capitals = per_text((data & 0xC0) != 0x80), per_text((data >= 65) & (data <= 90))
        failed = (words < MIN_WORDS, 100 * distinct < MIN_DISTINCT_PERCENT * words, 100 * capitals > MAX_CAPITALS_PERCENT * points, per_text(_SIGNS[data]) > 0)
        fails.append(sum(f.astype(np.int32) << k for k, f in enumerate(failed)))
    return np.concatenate(fails)


def failed_filters(docs: DataFrame, part: str) -> DataFrame:
    """(part, id, fails) of each document; bit k of fails is set if filter k rejects it.

    Rows of one part with equal doc_id are one document, which fails what any
    of them fails.  Equal texts are told by their SHA-256 digest; those with
    the least doc_id are the first ones, all others are copies.
    """
    texts = docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )

    def run(batches):
        for batch in batches:
            fails = pa.array(_text_fails(batch.column("text")), pa.int32())
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("id", "part", "digest")), fails], ["id", "part", "digest", "fails"])

    rows = texts.withColumn("digest", F.unhex(F.sha2("text", 256))).mapInArrow(run, "id long, part string, digest binary, fails int")
    rows = materialize(rows)
    # A text may have countless copies, so its first id is joined back by that id, not by the text.
    firsts = rows.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    copy = F.when(F.col("first").isNull(), 1 << 4).otherwise(0)
    each = rows.join(firsts, ["id", "digest"], "left").select("part", "id", F.col("fails").bitwiseOR(copy).alias("fails"))
    return each.groupBy("part", "id").agg(F.bit_or("fails").alias("fails"))


def members(ids: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which of the sorted ``ids`` are in the sorted ``others``.

    A block of ids at a time gallops: from where the last block ended, the
    stride doubles until it passes the block; only that stretch is bisected.
    """
    found, at = np.zeros(len(ids), bool), 0
    for start in range(0, len(ids), BLOCK):
        block, stride = ids[start : start + BLOCK], 1
        while at + stride < len(others) and others[at + stride] <= block[-1]:
            stride *= 2
        stretch = others[at : at + stride + 1]
        if not len(stretch):
            break
        places = np.searchsorted(stretch, block)
        found[start : start + BLOCK] = stretch[np.minimum(places, len(stretch) - 1)] == block
        at += int(places[-1])
    return found


def removals(failing: list[np.ndarray], groups: list[np.ndarray]) -> np.ndarray:
    """[filter, filters before it as bits, group]: ids of the group that the filter removes after those.

    ``failing`` holds each filter's sorted list, ``groups`` sorted lists of ids
    to count apart.  The first group is all ids and not listed.
    """
    removed = np.zeros((len(failing), len(_SETS), 1 + len(groups)), np.int64)
    for k, ids in enumerate(failing):
        also = np.zeros(len(ids), np.int64)
        for j, others in enumerate(failing):
            if j != k:
                also |= members(ids, others).astype(np.int64) << j
        chosen = [also, *(also[members(ids, group)] for group in groups)]
        counts = np.stack([np.bincount(c, minlength=len(_SETS)) for c in chosen], axis=1)
        for before in _SETS:
            removed[k, before] = counts[_SETS & before == 0].sum(axis=0)
    return removed


def removal_counts(rows: DataFrame) -> DataFrame:
    """Sums of :func:`removals` over ``rows`` (part, id, fails, good, toxic), one row per part, filter and set before it.

    With ids, the part's documents, failing, those that fail the filter, and
    kept, those that pass both the filter and the set.
    """
    n = len(FILTERS)
    filters, sets = np.divmod(np.arange(n << n), 1 << n)
    valid = np.flatnonzero(sets >> filters & 1 == 0)
    filters, sets = filters[valid], sets[valid]
    names = ["part", "filter", "before", "ids", "failing", "kept", "removed", "good", "toxic"]

    def run(batches):
        for batch in batches:
            parts = batch.column("part").dictionary_encode()
            bounds = np.concatenate(([0], np.flatnonzero(np.diff(np.asarray(parts.indices))) + 1, [batch.num_rows]))
            ids, fails, good, toxic = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("id", "fails", "good", "toxic"))
            for a, b in zip(bounds[:-1], bounds[1:]):
                if a == b:
                    continue
                own = ids[a:b]
                failing = [own[fails[a:b] >> k & 1 == 1] for k in range(n)]
                removed = removals(failing, [own[good[a:b]], own[toxic[a:b]]])
                union = np.zeros(len(_SETS), np.int64)
                for s in _SETS[1:]:
                    last = int(s).bit_length() - 1
                    union[s] = union[s ^ 1 << last] + removed[last, s ^ 1 << last, 0]
                columns = [np.full(len(valid), b - a), np.array([len(f) for f in failing])[filters], b - a - union[sets | 1 << filters], *removed[filters, sets].T]
                part = pa.array([batch.column("part")[int(a)].as_py()] * len(valid), pa.string())
                yield pa.RecordBatch.from_arrays([part, pa.array(filters, pa.int32()), pa.array(sets, pa.int32()), *map(pa.array, columns)], names)

    sizes = rows.sortWithinPartitions("part", "id").mapInArrow(run, "part string, filter int, before int, " + ", ".join(f"{c} long" for c in names[3:]))
    return sizes.groupBy("part", "filter", "before").agg(*(F.sum(c).alias(c) for c in names[3:]))


def filter_orders(spark: SparkSession) -> DataFrame:
    """(filter_order, step, filter, before) of each step of each order: a table of fixed size."""
    n = len(FILTERS)
    steps = [("".join(FILTERS[k] for k in order), i + 1, order[i], sum(1 << k for k in order[:i])) for order in permutations(range(n)) for i in range(n)]
    return spark.createDataFrame(steps, "filter_order string, step int, filter int, before int")


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Per part, order of the filters and step: documents kept, removed, failing but gone, and what the removal costs.

    ``docs`` has doc_id, text and the column named by ``part``; ``labels`` has
    doc_id, quality and toxic, of which any row with a 1 counts.  A null text
    or part is empty, a null doc_id is one document that comes before all
    others.  Other columns are ignored; without documents there are no parts.
    ``shapley`` is the filter's removals, summed over all orders.
    """
    n = len(FILTERS)
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("id")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    marked = failed_filters(docs, part).join(marks, "id", "left").fillna(False, ["good", "toxic"])
    counts = removal_counts(marked)
    own = Window.partitionBy("part", "filter")
    orders_with = F.get(F.array(*(F.lit(factorial(k) * factorial(n - 1 - k)) for k in range(n))), F.bit_count("before"))
    counts = counts.select("*", F.min(F.when(F.bit_count("before") == n - 1, F.col("removed"))).over(own).alias("unique_fails"), F.sum(orders_with * F.col("removed")).over(own).alias("shapley"))
    steps = counts.join(F.broadcast(filter_orders(docs.sparkSession)), ["filter", "before"])
    return steps.select(
        "part", "filter_order", "step", "kept", "removed", (F.col("failing") - F.col("removed")).alias("redundant"), "unique_fails",
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"), "shapley",
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents, by language."""
    return audit_filters(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "labels")))
