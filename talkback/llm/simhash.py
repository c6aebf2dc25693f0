"""SimHash near-duplicates: fingerprints of 64 bits that differ in at most three.

Of two such fingerprints' halves, one differs in at most one bit.  So each
fingerprint is indexed by its two halves, and by each half with one bit left
out; those that share an entry are compared in full.  An entry with too many
fingerprints is cut again, in the same way, within the half that may still
differ; after two more cuts no entry can hold more than LIMIT.  Copies are
folded first, and an entry reports a tree over its linked fingerprints, not
all their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback.llm.components import connected_components
from talkback.session import materialize, table_path

SHINGLE_WORDS, SEED = 3, 42
#: Most bits in which linked fingerprints differ.  One of two halves then differs in one bit or none.
MAX_DISTANCE = 3
#: Fingerprints that one entry of the index compares; three cuts leave at most 2 ** 11.
LIMIT = 4096
#: A fingerprint with more than one in this many rows is joined without a shuffle.
HOT = 1000

_ENTRY = ["agree", "apart", "value"]


def simhash(text: str) -> int:
    """Fingerprint of a text: each bit is the majority of that bit over the hashes of its shingles."""
    words = text.encode("utf-8").lower().split()  # bytes: lowers A-Z, splits at space and U+0009-U+000D
    if not words:
        return 0
    size = min(SHINGLE_WORDS, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SEED), shingles), np.uint64, len(words) - size + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 255 << 8):
        part = hashes[start : start + (255 << 8)]
        # Eight bits to a word of eight bytes: up to 255 rows add up without a carry.
        bits = np.unpackbits(part.view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, 8)
        ones += np.add.reduceat(bits, np.arange(0, len(part), 255), axis=0).view(np.uint8).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """(doc_id, fp) of every row of ``docs``; a null text is empty."""

    def run(batches):
        for batch in batches:
            found = np.fromiter((simhash(text.as_py() or "") for text in batch.column("text")), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _cuts(first: int, width: int) -> Column:
    """Index entries for the free bits from ``first`` on: each half, whole or without one of its bits.

    An array of (agree, apart): bits that are the same in all fingerprints of
    an entry, and the bit in which linked ones differ.
    """
    half = width // 2
    entries = []
    for low in (first, first + half):
        whole = ((1 << half) - 1) << low
        entries.append((whole, 0))
        entries += [(whole ^ 1 << bit, 1 << bit) for bit in range(low, low + half)]
    return F.array(*(F.struct(F.lit(_signed(a)).alias("agree"), F.lit(_signed(b)).alias("apart")) for a, b in entries))


def _index(open_rows: DataFrame, width: int) -> DataFrame:
    """``open_rows`` (fp, agree, apart), of which ``width`` bits next to each other are free, by their finer entries."""
    free = F.bitwise_not(F.col("agree").bitwiseOR(F.col("apart")))
    cuts = F.lit(None)
    for first in range(0, 64, width):
        cuts = F.when(free == _signed(((1 << width) - 1) << first), _cuts(first, width)).otherwise(cuts)
    rows = open_rows.select("fp", F.col("agree").alias("a"), F.col("apart").alias("b"), F.explode(cuts).alias("cut"))
    rows = rows.select("fp", F.col("a").bitwiseOR(F.col("cut.agree")).alias("agree"), F.col("b").bitwiseOR(F.col("cut.apart")).alias("apart"))
    return rows.withColumn("value", F.col("fp").bitwiseAND(F.col("agree")))


def _trees(fps: np.ndarray, apart: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (a, b) that join the same fingerprints as all pairs that differ in the bits ``apart`` and in few others."""
    found = [np.zeros((2, 0), np.int64)]
    for start in range(0, len(fps), 512):
        differ = fps[start : start + 512, None] ^ fps[None, start:]
        i, j = np.nonzero((np.bitwise_count(differ) <= MAX_DISTANCE) & (differ & apart == apart))
        found.append(np.stack((i, j))[:, i < j] + start)
    i, j = np.concatenate(found, axis=1)
    least = np.arange(len(fps))
    while True:
        known = least.copy()
        np.minimum.at(least, i, known[j])
        np.minimum.at(least, j, known[i])
        least = least[least]
        if (least == known).all():
            break
    rest = np.flatnonzero(least != np.arange(len(fps)))
    return fps[rest], fps[least[rest]]


def _links(agree: np.ndarray, apart: np.ndarray, value: np.ndarray, fps: np.ndarray, bounds: np.ndarray) -> Iterator[tuple]:
    """Links (a, b) within each entry; entry i is rows bounds[i] to bounds[i + 1]."""
    sizes, starts = np.diff(bounds), bounds[:-1]
    pairs = starts[sizes == 2]
    differ = fps[pairs] ^ fps[pairs + 1]
    linked = pairs[(np.bitwise_count(differ) <= MAX_DISTANCE) & (differ & apart[pairs] == apart[pairs])]
    yield fps[linked], fps[linked + 1]
    # Linked fingerprints differ in the bits apart: without both values of each, an entry has no links.
    mixed = (np.bitwise_or.reduceat(fps, starts) & ~np.bitwise_and.reduceat(fps, starts) & apart[starts]) == apart[starts]
    for k in np.flatnonzero((sizes > 2) & mixed):
        yield _trees(fps[bounds[k] : bounds[k + 1]], apart[bounds[k]])


def _compare(batches) -> Iterator[pa.RecordBatch]:
    """Links (a, b) of sorted index rows; rows of entries beyond LIMIT come back as a, agree, apart.

    Holds one batch and at most LIMIT rows of an entry that continues.
    """
    held, crowded = np.zeros((4, 0), np.uint64), None
    names = ["a", "b", "agree", "apart"]

    def linked(rows, bounds):
        ends = list(_links(*rows, bounds))
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*ends))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.nulls(len(a), pa.int64()), pa.nulls(len(a), pa.int64())], names)

    def returned(rows):
        agree, apart, _, fps = (pa.array(column.view(np.int64)) for column in np.ascontiguousarray(rows))
        return pa.RecordBatch.from_arrays([fps, pa.nulls(len(fps), pa.int64()), agree, apart], names)

    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.stack([np.asarray(batch.column(c)).view(np.uint64) for c in (*_ENTRY, "fp")])
        rows = np.concatenate((held, new), axis=1)
        bounds = np.concatenate(([0], np.flatnonzero((rows[:3, 1:] != rows[:3, :-1]).any(axis=0)) + 1, [rows.shape[1]]))
        key = rows[:3, -1].copy()
        large = np.flatnonzero(np.diff(bounds) > LIMIT).tolist()
        if crowded is not None and (rows[:3, 0] == crowded).all():
            large = [0, *(k for k in large if k)]
        for k in large:
            yield returned(rows[:, bounds[k] : bounds[k + 1]])
        last = len(bounds) - 2
        crowded = key if last in large else None
        held = np.zeros((4, 0), np.uint64) if last in large else rows[:, bounds[last] :]
        keep = np.ones(len(bounds) - 1, bool)
        keep[[*large, last]] = False
        rows = rows[:, np.repeat(keep, np.diff(bounds))]
        if rows.shape[1]:
            yield linked(rows, np.concatenate(([0], np.cumsum(np.diff(bounds)[keep]))))
    if held.shape[1]:
        yield linked(held, np.array([0, held.shape[1]]))


def fingerprint_links(distinct: DataFrame) -> DataFrame:
    """Links (a, b) that connect whatever fingerprints of ``distinct`` (fp) are reachable over few differing bits."""
    rows = distinct.select("fp", F.lit(0).cast("long").alias("agree"), F.lit(0).cast("long").alias("apart"))
    width, links = 64, []
    while True:
        index = _index(rows, width)
        index = index.repartition("agree", "value").sortWithinPartitions(*_ENTRY).select(*_ENTRY, "fp")
        found = materialize(index.mapInArrow(_compare, "a long, b long, agree long, apart long"))
        links.append(found.where("b IS NOT NULL").select("a", "b"))
        rows = found.where("b IS NULL").select(F.col("a").alias("fp"), "agree", "apart")
        width //= 2
        if rows.isEmpty():
            break
    every = links[0]
    for more in links[1:]:
        every = every.union(more)
    return every.distinct()


def simhash_classes(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    fingerprint is 16 hexadecimal digits; component_id is the least doc_id
    reachable over fingerprints that differ in at most MAX_DISTANCE bits.  A
    text without words, or null, has fingerprint zero and is linked like any
    other.  Rows that repeat a doc_id are returned each; a null doc_id never
    names a class.  Other columns are ignored.
    """
    rows = materialize(fingerprints(docs))
    distinct = materialize(rows.groupBy("fp").agg(F.min("doc_id").alias("least"), F.count("*").alias("copies")))
    reached = connected_components(fingerprint_links(distinct))
    members = distinct.join(reached, distinct["fp"] == reached["id"], "left").select("fp", "least", "copies", F.coalesce("component", "fp").alias("component"))
    members = materialize(members)
    names = members.groupBy("component").agg(F.min("least").alias("component_id"))
    classes = materialize(members.join(names, "component").select("fp", "copies", "component_id"))
    total = distinct.agg(F.sum("copies")).first()[0] or 0
    hot = F.broadcast(classes.where(F.col("copies") * HOT > total))  # fewer than HOT rows
    cold = rows.join(hot, "fp", "left_anti").join(classes, "fp")
    named = rows.join(hot, "fp").unionByName(cold)
    return named.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and class of near-duplicates of every document."""
    return simhash_classes(spark.read.parquet(table_path(folder, "documents")))
