"""Removal of byte strings that already occurred earlier in a corpus.

A byte is removed when some string of LENGTH bytes that covers it also starts
earlier: in a document with a smaller doc_id, or earlier in the same one.
The work follows a suffix array, of chosen suffixes only:

1. Every string of LENGTH bytes has an anchor, the least hash of its
   ANCHOR-byte pieces, so equal strings have equal anchors wherever they are.
   Neighbouring strings with a common anchor form a block, about one for
   every 40 bytes.
2. Blocks are ordered by anchor, then by their whole content: Spark samples
   splitters and range-partitions them, each partition sorts locally, and
   neighbours are compared.  A block equal to an earlier one is covered.
3. Where blocks share an anchor but not their content (at the edges of a
   repeated passage, or at an edit), their strings are compared one by one.
   Anchors at the border of two partitions count among these.

Strings are compared by 64-bit hashes of their bytes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback.llm.groups import sorted_groups
from talkback.llm.words import mix, prefix_hashes, span_hashes, text_chunks
from talkback.session import materialize, table_path

LENGTH, ANCHOR = 100, 24


def _blocks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(anchor hash, content hash, row, start, end) of each block; its strings start in [start, end)."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none.view(np.uint64), none.view(np.uint64), none, none, none
    sums = prefix_hashes(data)
    at = np.arange(len(data) - ANCHOR + 1)
    pieces = span_hashes(sums, at, at + ANCHOR)
    bits = np.uint64(int(len(data)).bit_length())
    least = (pieces >> bits << bits) | at.astype(np.uint64)  # the leftmost of equal pieces
    width, window = 1, LENGTH - ANCHOR + 1
    while 2 * width <= window:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < window:
        least = np.minimum(least[: len(least) - (window - width)], least[window - width :])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    valid = np.arange(len(anchor)) + LENGTH <= offsets[row + 1]
    begins = valid.copy()
    begins[1:] &= (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
    start = np.flatnonzero(begins)
    last = valid.copy()
    last[:-1] &= begins[1:] | ~valid[1:]
    end = np.flatnonzero(last) + 1
    content = mix(span_hashes(sums, start, end + LENGTH - 1) + (anchor[start] - start).astype(np.uint64))
    return pieces[anchor[start]], content, row[start], start, end


def _suffixes(docs: DataFrame) -> DataFrame:
    """All blocks of all texts, with their places."""

    def run(batches):
        for batch in batches:
            at, tie = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            for first, data, offsets in text_chunks(batch.column(2)):
                k1, k2, row, start, end = _blocks(data, offsets)
                columns = [k1.view(np.int64), k2.view(np.int64), at[first + row], tie[first + row], start - offsets[row], end - offsets[row]]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns)], names)

    names = ["k1", "k2", "at", "tie", "start", "end"]
    return docs.select("at", "tie", "text").mapInArrow(run, "k1 long, k2 long, at long, tie int, start long, end long")


def _compared(suffixes: DataFrame) -> DataFrame:
    """Spans of covered bytes (k1 null), and blocks whose strings need comparing one by one."""

    def spans(table: pa.Table, bounds: np.ndarray, border: bool) -> pa.RecordBatch:
        k2, at, tie, start, end = (np.asarray(table.column(c)) for c in ("k2", "at", "tie", "start", "end"))
        rows = np.arange(len(k2))
        group = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        new = np.ones(len(k2), bool)
        new[1:] = (k2[1:] != k2[:-1]) | (group[1:] != group[:-1])
        head = np.maximum.accumulate(np.where(new, rows, 0))
        covered = (at != at[head]) | (tie != tie[head]) | (start != start[head])
        mixed = np.bincount(group, weights=new) > 1
        if border:
            mixed[[0, -1]] = True
        closer = ~covered & mixed[group]
        keep = covered | closer
        key = pa.array(np.asarray(table.column("k1"))[keep], mask=covered[keep])
        return pa.RecordBatch.from_arrays([*(pa.array(c[keep]) for c in (at, tie, start, np.where(covered, end + LENGTH - 1, end))), key], ["at", "tie", "start", "end", "k1"])

    def run(batches):
        # The first and last groups of a partition may go on in its neighbours.
        waiting, first = None, True
        for table, bounds in sorted_groups(batches, ["k1"]):
            if waiting is not None:
                yield spans(*waiting, first)
                first = False
            waiting = table, bounds
        if waiting is not None:
            yield spans(*waiting, True)

    ranges = int(suffixes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = suffixes.repartitionByRange(ranges, "k1", "k2").sortWithinPartitions("k1", "k2", "at", "tie", "start")
    return ordered.mapInArrow(run, "at long, tie int, start long, end long, k1 long")


def _covered_strings(docs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Spans covered by single strings of ``blocks`` that occur earlier."""

    def cut(batches):
        for batch in batches:
            text = [data.as_buffer().to_pybytes()[a : b + LENGTH - 1] for data, a, b in zip(batch.column(4).cast(pa.binary()), batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in (5, 0, 1, 2)), pa.array(text, pa.binary())], ["k1", "at", "tie", "start", "bytes"])

    def compare(batches):
        for table, bounds in sorted_groups(batches, ["k1"]):
            for a, b in zip(bounds[:-1], bounds[1:]):
                part = table.slice(int(a), int(b - a))
                at, tie, start = (np.asarray(part.column(c)) for c in ("at", "tie", "start"))
                pieces = [x.as_buffer() for x in part.column("bytes")]
                lengths = np.array([x.size for x in pieces]) - LENGTH + 1
                row = np.repeat(np.arange(len(at)), lengths)
                begins = np.cumsum(lengths + LENGTH - 1) - lengths - LENGTH + 1
                inner = np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
                where = begins[row] + inner
                hashes = span_hashes(prefix_hashes(np.frombuffer(b"".join(pieces), np.uint8)), where, where + LENGTH)
                _, first, same = np.unique(hashes, return_index=True, return_inverse=True)
                first, place = first[same], start[row] + inner
                covered = (at[row] != at[row[first]]) | (tie[row] != tie[row[first]]) | (place != place[first])
                # Runs of covered strings make one span.
                opens = covered & ~np.concatenate(([False], covered[:-1] & (row[1:] == row[:-1])))
                closes = covered & ~np.concatenate((covered[1:] & (row[1:] == row[:-1]), [False]))
                yield pa.RecordBatch.from_arrays([pa.array(at[row[opens]]), pa.array(tie[row[opens]]), pa.array(place[opens]), pa.array(place[closes] + LENGTH)], ["at", "tie", "start", "end"])

    found = docs.select("at", "tie", "text").join(blocks, ["at", "tie"]).select("at", "tie", "start", "end", "text", "k1")
    found = found.mapInArrow(cut, "k1 long, at long, tie int, start long, bytes binary")
    return found.repartition("k1").sortWithinPartitions("k1", "at", "tie", "start").mapInArrow(compare, "at long, tie int, start long, end long")


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept binary) of every row of ``docs`` (doc_id, text).

    ``kept`` joins the bytes that no earlier string covers; it may end or
    begin within a character.  A null text is empty.  A null doc_id comes
    before all others; among rows that share a doc_id, the order is that of a
    hash of their texts, and equal rows keep the same bytes.  Other columns
    are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    docs = docs.withColumn("at", F.coalesce("doc_id", F.lit(-(2**63))))
    repeated = docs.groupBy("at").count().where("count > 1").limit(1).count() > 0
    docs = docs.withColumn("tie", F.hash("text") if repeated else F.lit(0)).select("doc_id", "at", "tie", "text")
    found = materialize(_compared(_suffixes(docs)))
    spans = found.where("k1 IS NULL").drop("k1").union(_covered_strings(docs, found.where("k1 IS NOT NULL").distinct()))
    spans = spans.groupBy("at", "tie").agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"))

    def run(batches):
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1).cast(pa.binary()), batch.column(2)):
                data = text.as_buffer().to_pybytes()
                kept, reached, runs = [], 0, 0
                if spans.is_valid:
                    for a, b in zip(*(np.asarray(spans.values.field(k)).tolist() for k in (0, 1))):
                        if a > reached or not runs:
                            kept.append(data[reached:a])
                            runs += 1
                        reached = max(reached, b)
                kept.append(data[reached:])
                kept = b"".join(kept)
                rows.append((len(data), len(data) - len(kept), runs, kept))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:3]), pa.array(columns[3], pa.binary())], names)

    joined = docs.join(spans, ["at", "tie"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def removed_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated strings of 100 bytes leaves of each document."""
    cut = without_repeats(spark.read.parquet(table_path(folder, "documents")))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
