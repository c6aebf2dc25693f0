"""Removal of lines that repeat earlier lines of the corpus, exactly or nearly.

An exact set-similarity join over lines.  A line's tokens are its distinct
runs of five words; a line of fewer words repeats only lines equal to it.
Tokens are ordered from rare to frequent, by counters of their hashes over all
lines, and lines similar enough share one of the first few (the prefix).
Lengths, positions in the order and hashed bitmaps rule out most other pairs
before Jaccard similarity is computed.  A line goes when an earlier one, by
(doc_id, line number), is similar enough.

Words are hashed by numpy within tasks.  Texts are read again for the prefixes
and for the few lines whose tokens are compared, so tokens are never stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback.llm.columns import let
from talkback.llm.sketch import Counters, summed_counters
from talkback.llm.words import mix, prefix_hashes, shingles, span_hashes, text_chunks, word_spans
from talkback.session import materialize, table_path

#: Words of a token.
WORDS = 5
#: Counters of token frequencies.
COUNTERS = 1 << 16
#: 64-bit words of the bitmap of a line's tokens.
BITMAP = 8
#: Low bits of a posting's key that hold the token's position; the last value stands for all from there on.
POSITION_BITS = 16
FAR = (1 << POSITION_BITS) - 1


class Lines(NamedTuple):
    """The lines with words of some texts, and their distinct tokens, line by line from rare to frequent."""

    text: np.ndarray  # row of each line's text
    number: np.ndarray  # from 0 within the text, blank lines counted
    digest: np.ndarray  # of the line's words
    tokens: np.ndarray
    owner: np.ndarray  # the line of each token
    sizes: np.ndarray  # tokens of each line


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, ...) with ``doc``, which orders documents and tells rows with one id apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.withColumn("doc", F.struct(F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"), F.hash(text).alias("text")))


def _lines(column: pa.Array, ranks: np.ndarray | None = None) -> Iterator[Lines]:
    """Lines of a column of lower-case texts, a chunk of texts at a time; ``ranks`` are those of the counters."""
    for row, data, offsets in text_chunks(column):
        starts, ends, first = word_spans(data, offsets)
        if not len(starts):
            continue
        words = span_hashes(prefix_hashes(data), starts, ends)
        breaks = np.concatenate(([0], np.cumsum(data == 10)))
        text = np.repeat(np.arange(len(first) - 1), np.diff(first))
        number = breaks[starts] - breaks[offsets[:-1]][text]
        begins = np.flatnonzero(np.concatenate(([True], (number[1:] != number[:-1]) | (text[1:] != text[:-1]))))
        lengths = np.diff(np.append(begins, len(words)))
        line = np.repeat(np.arange(len(begins)), lengths)
        place = (np.arange(len(words)) - begins[line]).astype(np.uint64)
        digest = mix(np.add.reduceat(mix(words + place * np.uint64(0x9E3779B97F4A7C15)), begins))
        inside = np.flatnonzero(line[WORDS - 1 :] == line[: 1 - WORDS])
        tokens, owner = shingles(words, WORDS)[inside], line[inside]

        # One sort brings each line's tokens into order: line, rank, then hash.
        bits = np.uint64(len(begins).bit_length())
        rank = ranks[(tokens % np.uint64(COUNTERS)).astype(np.int64)].astype(np.uint64) if ranks is not None else np.uint64(0)
        order = np.argsort((owner.astype(np.uint64) << (np.uint64(64) - bits)) | (rank << (np.uint64(58) - bits)) | (tokens >> (bits + np.uint64(6))))
        tokens, owner = tokens[order], owner[order]
        new = np.ones(len(tokens), bool)
        new[1:] = (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1])
        tokens, owner = tokens[new], owner[new]
        yield Lines(row + text[begins], number[begins], digest.view(np.int64), tokens, owner, np.bincount(owner, minlength=len(begins)))


def _bitmaps(lines: Lines) -> np.ndarray:
    """Bits hashed from each line's tokens, as BITMAP integers a line."""
    bits = np.zeros((len(lines.sizes), 64 * BITMAP), bool)
    bits[lines.owner, (mix(lines.tokens) % np.uint64(64 * BITMAP)).astype(np.int64)] = True
    return np.packbits(bits, axis=1).view(np.int64)


def _summaries(docs: DataFrame) -> DataFrame:
    """(id, text, line, digest, n, b0, ...) of all lines with words; per task (block not null) its counters of tokens."""
    maps = [f"b{k}" for k in range(BITMAP)]
    schema = f"id long, text int, line int, digest long, n int, {', '.join(f'{b} long' for b in maps)}, block int, counts binary"
    names = ["id", "text", "line", "digest", "n", *maps, "block", "counts"]

    def run(batches):
        counters = Counters(COUNTERS)
        for batch in batches:
            for lines in _lines(batch.column(2)):
                counters.add(lines.tokens)
                rows, n = pa.array(lines.text), len(lines.text)
                own = [batch.column(0).take(rows), batch.column(1).take(rows), pa.array(lines.number.astype(np.int32)), pa.array(lines.digest), pa.array(lines.sizes.astype(np.int32))]
                bits = np.ascontiguousarray(_bitmaps(lines).T)
                yield pa.RecordBatch.from_arrays([*own, *map(pa.array, bits), pa.nulls(n, pa.int32()), pa.nulls(n, pa.binary())], names)
        for block, counts in counters.blocks():
            none = [pa.nulls(1, t) for t in (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int32(), *[pa.int64()] * BITMAP)]
            yield pa.RecordBatch.from_arrays([*none, pa.array([block], pa.int32()), pa.array([counts], pa.binary())], names)

    return docs.select("doc.id", F.col("doc.text").alias("hash"), F.lower(F.col("text").cast("string")).alias("text")).mapInArrow(run, schema)


def _ranks(summaries: DataFrame) -> np.ndarray:
    """Rank of each counter from 0, ordinary, upwards by how far it exceeds the typical one; below 64."""
    counts = summed_counters(summaries.where("block IS NOT NULL"), COUNTERS)
    usual = np.median(counts)
    return np.log2(np.maximum(counts - usual - usual // 4 - 8, 0.5) * 2).astype(np.uint8)


def _met_postings(docs: DataFrame, ranks: np.ndarray, percent: int) -> DataFrame:
    """(key, at, digest): the tokens in prefixes of several different lines, and their positions there."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def post(batches):
        for batch in batches:
            for lines in _lines(batch.column(0), shared.value):
                at = np.arange(len(lines.tokens)) - (np.cumsum(lines.sizes) - lines.sizes)[lines.owner]
                prefix = lines.sizes + (-percent * lines.sizes) // 100 + 1  # n - ceil(n * percent / 100) + 1
                kept = np.flatnonzero(at < prefix[lines.owner])
                keys = (lines.tokens[kept] & ~np.uint64(FAR)) | np.minimum(at[kept], FAR).astype(np.uint64)
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(lines.digest[lines.owner[kept]])], ["key", "digest"])

    def meet(batches):
        # Sorted rows stream through; only the last one waits for its successor.
        last, known = np.zeros((2, 0), np.int64), False
        for batch in batches:
            rows = np.concatenate((last, [np.asarray(batch.column(0)), np.asarray(batch.column(1))]), axis=1)
            if not rows.shape[1]:
                continue
            new = np.ones(rows.shape[1], bool)
            new[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
            rows = rows[:, new]
            same = rows[0, 1:] >> POSITION_BITS == rows[0, :-1] >> POSITION_BITS
            met = np.concatenate(([known], same)) | np.concatenate((same, [False]))
            yield found(rows[:, :-1][:, met[:-1]])
            last, known = rows[:, -1:], bool(met[-1])
        if known:
            yield found(last)

    def found(rows):
        return pa.RecordBatch.from_arrays([pa.array(rows[0] >> POSITION_BITS), pa.array((rows[0] & FAR).astype(np.int32)), pa.array(rows[1])], ["key", "at", "digest"])

    postings = docs.select(F.lower(F.col("text").cast("string")).alias("text")).mapInArrow(post, "key long, digest long")
    return postings.repartition(F.shiftright("key", POSITION_BITS)).sortWithinPartitions("key", "digest").mapInArrow(meet, "key long, at int, digest long")


def _similar(pairs: DataFrame, lines: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (later, earlier) of digests whose Jaccard similarity reaches ``percent``.

    ``lines`` has a place for each digest, from which its tokens are read again.
    """
    wanted = pairs.select(F.explode(F.array("later", "earlier")).alias("digest")).distinct().join(lines, "digest")
    wanted = materialize(wanted.groupBy("place.doc").agg(F.collect_set("place.line").alias("wanted")))  # written first: a small table spares the texts a shuffle

    def run(batches):
        for batch in batches:
            for lines in _lines(batch.column(0)):
                ends = np.cumsum(lines.sizes)
                wanted = {row: set(batch.column(1)[int(row)].as_py()) for row in np.unique(lines.text)}
                kept = [k for k, (row, number) in enumerate(zip(lines.text, lines.number)) if number in wanted[row]]
                sets = [lines.tokens[ends[k] - lines.sizes[k] : ends[k]].view(np.int64) for k in kept]
                yield pa.RecordBatch.from_arrays([pa.array(lines.digest[kept]), pa.array(sets, pa.list_(pa.int64()))], ["digest", "tokens"])

    texts = docs.join(wanted, "doc").select(F.lower(F.col("text").cast("string")).alias("text"), "wanted")
    sets = materialize(texts.mapInArrow(run, "digest long, tokens array<long>").dropDuplicates(["digest"]))
    both = pairs.join(sets.select(F.col("digest").alias("later"), F.col("tokens").alias("x")), "later").join(sets.select(F.col("digest").alias("earlier"), F.col("tokens").alias("y")), "earlier")
    both = both.withColumn("shared", F.size(F.array_intersect("x", "y")))
    return both.where(100 * F.col("shared") >= percent * (F.size("x") + F.size("y") - F.col("shared"))).select("later", "earlier")


def repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """(doc, lines) with the numbers, from 0, of the lines to remove from each document of ``docs`` (doc, text)."""
    summaries = materialize(_summaries(docs))
    lines = summaries.where("block IS NULL").withColumn("place", F.struct(F.struct("id", "text").alias("doc"), "line"))
    met = materialize(_met_postings(docs, _ranks(summaries), percent))

    # Of keys with the same lines, one is enough.
    keys = met.groupBy("key").agg(F.count("*").alias("lines"), F.bit_xor(F.xxhash64("digest")).alias("all"))
    met = materialize(met.join(keys.groupBy("lines", "all").agg(F.min("key").alias("key")).select("key", "lines"), "key"))
    # Equal lines are one class, at its first place.
    bits = [f"b{k}" for k in range(BITMAP)]
    classes = lines.join(met.select("digest").distinct(), "digest", "left_semi").groupBy("digest").agg(F.min("place").alias("place"), *(F.first(c).alias(c) for c in ("n", *bits)))
    classes = materialize(classes)
    met = materialize(met.join(classes, "digest"))

    # Tokens before the shared one, itself and those after it bound the overlap, and so do differing bits.
    bound = "least(x.at, y.at) + least(x.n - x.at, y.n - y.at)"
    differing = " + ".join(f"bit_count(x.{b} ^ y.{b})" for b in bits)
    fits = F.expr(
        f"100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) AND y.place < x.place"
        f" AND (greatest(x.at, y.at) = {FAR} OR 100 * ({bound}) >= {percent} * (x.n + y.n - ({bound})))"
        f" AND {100 + percent} * (x.n + y.n - ({differing})) >= {2 * percent} * (x.n + y.n)"
    )

    # Most lines with a near copy are like the first line of some key; only others meet all earlier ones.
    heads = met.groupBy("key").agg(F.min(F.struct("place", "digest", "at", "n", *bits)).alias("y"))
    pairs = materialize(met.alias("x").join(heads, "key").where(fits).select(F.col("x.digest").alias("later"), F.col("y.digest").alias("earlier")).distinct())
    gone = materialize(_similar(pairs, classes, docs, percent).select(F.col("later").alias("digest")).distinct())
    many = met.where("lines > 2")
    more = many.join(gone, "digest", "left_anti").alias("x").join(many.alias("y"), "key").where(fits).select(F.col("x.digest").alias("later"), F.col("y.digest").alias("earlier")).distinct()
    more = materialize(more.join(pairs, ["later", "earlier"], "left_anti"))
    gone = gone.union(_similar(more, classes, docs, percent).select("later")).distinct().select("digest", F.lit(True).alias("near"))

    # Written first: if few lines repeat, this small table spares all lines a shuffle.
    copied = lines.groupBy("digest").agg(F.min("place").alias("first"), F.count("*").alias("copies")).where("copies > 1").select("digest", "first")
    verdict = materialize(copied.join(gone, "digest", "full"))
    removed = lines.select("digest", "place").join(verdict, "digest").where("near IS NOT NULL OR place > first").select("place.*")
    return removed.groupBy("doc").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def without_repeated_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text, ...) without lines that repeat an earlier one; every row and column stays.

    Lines without words always stay.  Earlier is a smaller doc_id
    (null: the smallest), or a line further up; among rows with one id, the
    order is that of a hash of their texts, and equal rows keep the same
    lines.  Whether a line goes does not depend on what else is removed.
    """
    rows = _keyed(docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text"))
    removed = repeated_lines(rows.select("doc", "text"), percent)
    lines = F.split(F.col("text").cast("string"), "\n")
    left = let(lines, lambda x: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), "lines"), lambda i: F.get(x, i)), "\n"))
    text = F.when(F.col("lines").isNull(), F.col("row.text")).otherwise(left)
    return rows.join(removed, "doc", "left").withColumn("row", F.col("row").withField("text", text)).select("row.*")


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of the repeated lines in every document."""
    docs = _keyed(spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text"))
    text = F.coalesce("text", F.lit(""))
    n_lines = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1
    found = docs.select("doc_id", "doc", n_lines.alias("n_lines")).join(repeated_lines(docs), "doc", "left")
    return found.select("doc_id", "n_lines", F.coalesce(F.size("lines"), F.lit(0)).alias("n_removed"), F.coalesce("lines", F.array().cast("array<int>")).alias("removed_lines"))
