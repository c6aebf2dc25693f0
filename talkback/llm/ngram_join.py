"""Similarity join of texts on their word n-grams, as classes of linked documents.

Two texts link when the Jaccard similarity of their sets of distinct n-grams
reaches a threshold.  No link between different texts is missed:

1. Equal sets are folded into the document with the least id.
2. Each set's n-grams are ordered from rare to frequent by a count sketch of
   the whole corpus.  Sets similar enough share an n-gram among the first
   ``size - ceil(threshold * size) + 1``, so only these are keys.  Of keys with
   the same documents one is enough.
3. Within a key, every set is first compared with the key's least document,
   which joins groups of near copies in one step per member.
4. Keys whose documents still lie in different classes are cut into tiles of
   bounded numbers of documents ordered by size.  Tiles of compatible sizes
   are compared by hashed bitmaps, folded to few bits a member: differing
   bits bound the overlap from above.  Pairs that pass are compared by whole
   bitmaps, and what is left by exact intersection of sorted arrays.
5. Links lie within classes, so each text's links are counted there: tiles of
   a class are compared exactly, and only sums leave them.

An n-gram is represented by a 64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback.llm.components import connected_components
from talkback.llm.groups import sorted_groups
from talkback.llm.sketch import Counters, summed_counters
from talkback.llm.words import hashed_words, mix, shingles
from talkback.session import materialize, table_path

#: Counters of the frequency sketch: 4 bytes each from every task, 1 byte each when broadcast.
SKETCH_SIZE = 1 << 20
#: Most documents of one key that are compared with each other in one group.
TILE = 1024
#: Most n-grams, about, of the documents of one class in one tile.
TILE_GRAMS = 1 << 20
#: Bitmaps have eight bits a member or more up to this width, and one bit a member or more beyond it.
WIDE = 4096
#: Least width to which bitmaps are folded for the comparison within keys.
OUTLINE = 512


def _sets(batch: pa.RecordBatch, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row, sorted distinct n-gram hashes) of each text of a (doc_id, text) batch."""
    for row, hashes, first in hashed_words(batch.column(1)):
        for i in range(len(first) - 1):
            yield row + i, np.unique(shingles(hashes[first[i] : first[i + 1]], n))


def _pieces(batches: Iterator[pa.RecordBatch], rows: int = 1024) -> Iterator[pa.RecordBatch]:
    """The batches cut into few rows each, so that little is held beside them."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))


def _binary(arrays: list[np.ndarray]) -> pa.Array:
    return pa.array([a.tobytes() for a in arrays], pa.binary())


def _digest(grams: np.ndarray) -> tuple[np.int64, np.int64]:
    """128 bits that tell sets of one size apart."""
    return grams.sum(dtype=np.uint64).astype(np.int64), mix(grams ^ np.uint64(0x5555555555555555)).sum(dtype=np.uint64).astype(np.int64)


def ngram_sets(docs: DataFrame, n: int) -> DataFrame:
    """(doc_id, size, grams) with the sorted hashes as little-endian bytes."""

    def run(batches):
        for batch in _pieces(batches):
            found = [s for _, s in _sets(batch, n)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([len(s) for s in found], pa.int64()), _binary(found)], ["doc_id", "size", "grams"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, size long, grams binary")


def _summaries(docs: DataFrame, n: int) -> DataFrame:
    """Per document its set's size and 128-bit digest; per task (block not null) its sketch counters."""

    def run(batches):
        counters = Counters(SKETCH_SIZE)
        for batch in batches:
            size, d1, d2 = (np.zeros(batch.num_rows, np.int64) for _ in range(3))
            for row, grams in _sets(batch, n):
                size[row] = len(grams)
                d1[row], d2[row] = _digest(grams)
                counters.add(grams)
            none = [pa.nulls(batch.num_rows, t) for t in (pa.int32(), pa.binary())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (size, d1, d2)), *none], names)
        for block, counts in counters.blocks():
            yield pa.RecordBatch.from_arrays([*(pa.nulls(1, pa.int64()) for _ in range(4)), pa.array([block], pa.int32()), pa.array([counts], pa.binary())], names)

    names = ["doc_id", "size", "d1", "d2", "block", "counts"]
    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, size long, d1 long, d2 long, block int, counts binary")


def _rarity(summaries: DataFrame) -> np.ndarray:
    """Class 0 (ordinary) to 15 (most frequent) of each sketch counter, by how far it exceeds the typical one."""
    counts = summed_counters(summaries.where("block IS NOT NULL"), SKETCH_SIZE).astype(float)
    usual = np.median(counts)
    excess = np.maximum(counts - usual - 4 * np.sqrt(usual) - 3, 1)
    return np.minimum(np.log2(excess), 15).astype(np.uint8)


def _bitmap(grams: np.ndarray) -> np.ndarray:
    """Bits hashed from a set; their number is a power of two that grows with the set's size."""
    least = max(64, 1 << int(len(grams)).bit_length())
    width = max(least, min(8 * least, WIDE))
    bits = np.zeros(width, bool)
    bits[(mix(grams) % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little")


def _outline(bitmap: np.ndarray, size: int) -> np.ndarray:
    """A bitmap folded to OUTLINE bits, or two to four a member if those are more: light to send, and enough to tell most sets apart."""
    width = max(OUTLINE, 2 << int(size).bit_length()) // 8
    return np.bitwise_or.reduce(bitmap.reshape(-1, width)) if len(bitmap) > width else bitmap


def _keys(docs: DataFrame, n: int, percent: int, rarity: np.ndarray) -> DataFrame:
    """(doc_id, size, keys, bitmap, outline): the rarest n-grams by which similar sets meet."""
    ranks = docs.sparkSession.sparkContext.broadcast(rarity)

    def run(batches):
        for batch in _pieces(batches):
            sizes, keys, bitmaps = [], [], []
            for _, grams in _sets(batch, n):
                rank = ranks.value[(grams % np.uint64(SKETCH_SIZE)).astype(np.int64)].astype(np.uint64)
                order = np.sort((rank << np.uint64(60)) | (grams >> np.uint64(4)))
                sizes.append(len(grams))
                keys.append(order[: len(grams) - ceil(percent * len(grams) / 100) + 1 if len(grams) else 0].view(np.int64))
                bitmaps.append(_bitmap(grams))
            ends = np.cumsum([0, *map(len, keys)], dtype=np.int32)
            flat = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), _binary(bitmaps), _binary(list(map(_outline, bitmaps, sizes)))], ["doc_id", "size", "keys", "bitmap", "outline"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, size long, keys array<long>, bitmap binary, outline binary")


def _met_postings(keyed: DataFrame) -> DataFrame:
    """(key, doc_id, least): the keys that several documents have, each with its least document.

    Of keys with the same documents, such as those of one repeated passage, one is enough.
    """
    # Dealt by key once, for counting and for the join.
    postings = keyed.select("doc_id", F.explode("keys").alias("key")).where("key IS NOT NULL").repartition("key")
    code = F.xxhash64("doc_id")
    documents = [F.count("*").alias("n"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most"), F.bit_xor(code).alias("mixed"), F.sum(F.shiftright(code, 32)).alias("total")]
    shared = postings.groupBy("key").agg(*documents).where("least < most")
    shared = shared.groupBy("n", "least", "most", "mixed", "total").agg(F.min("key").alias("key")).select("key", "least")
    return postings.join(shared, "key").select("key", "doc_id", "least")


def _verified(pairs: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the pairs (a, b) whose exact similarity reaches the threshold."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = materialize(ngram_sets(docs.join(ids, "doc_id", "left_semi"), n))
    left = sets.select(F.col("doc_id").alias("a"), F.col("grams").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("grams").alias("y"))

    def run(batches):
        for batch in batches:
            keep = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                both = np.concatenate((x, y))
                both.sort(kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return pairs.join(right, "b").join(left, "a").select("a", "b", "x", "y").mapInArrow(run, "a long, b long")


def _possible(pairs: DataFrame, keyed: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs (a, b) that sizes and bitmaps cannot rule out."""
    left = keyed.select(F.col("doc_id").alias("a"), F.col("size").alias("size_a"), F.col("bitmap").alias("x"))
    right = keyed.select(F.col("doc_id").alias("b"), F.col("size").alias("size_b"), F.col("bitmap").alias("y"))

    def run(batches):
        for batch in batches:
            sizes = np.stack([np.asarray(batch.column(2)), np.asarray(batch.column(3))])
            keep = [len(_close_pairs(sizes[:, k], np.arange(2), [x, y], None, percent)[0]) > 0 for k, (x, y) in enumerate(zip(batch.column(4), batch.column(5)))]
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    joined = pairs.join(right, "b").join(left, "a").where(F.expr(f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b)"))
    return joined.select("a", "b", "size_a", "size_b", "x", "y").mapInArrow(run, "a long, b long")


def _tile_pairs(contested: DataFrame, percent: int) -> DataFrame:
    """Pairs of different classes within a key that sizes and bitmaps cannot rule out.

    ``contested`` has key, doc_id, size, component and bitmap.  Documents of a
    key are dealt over tiles of about TILE by rank of size; each pair of tiles
    whose size ranges are compatible is one group.
    """
    counts = contested.groupBy("key").agg(F.count("*").alias("n"))
    rows = contested.join(counts, "key")
    band = F.floor(F.log(F.col("size").cast("double")) / F.log(F.lit(100 / percent)))
    rows = rows.withColumn("band", band).withColumn("cells", F.ceil(F.col("n") / TILE).cast("int"))
    rows = rows.withColumn("cell", F.pmod(F.xxhash64("doc_id"), F.col("cells")).cast("int"))
    few = rows.where("cells = 1").select("key", F.lit(0).cast("long").alias("lower"), F.lit(0).alias("i"), F.lit(0).alias("j"), F.lit(False).alias("cross"), F.lit(False).alias("right"), "doc_id", "size", "component", "bitmap")
    cells = rows.where("cells > 1").withColumn("other", F.explode(F.expr("sequence(0, cells - 1)")))

    def side(lower, i, j, cross, right) -> DataFrame:
        return cells.select("key", lower.alias("lower"), i.alias("i"), j.alias("j"), cross.alias("cross"), right.alias("right"), "doc_id", "size", "component", "bitmap")

    # A key of few documents is one tile.  In others a document meets the cells of
    # its own size band, each pair of cells once, and those of the next band.
    cell, other, band = F.col("cell"), F.col("other"), F.col("band")
    own = side(band * 2, F.least(cell, other), F.greatest(cell, other), cell != other, cell > other)
    lower = side(band * 2 + 1, cell, other, F.lit(True), F.lit(False))
    upper = side(band * 2 - 1, other, cell, F.lit(True), F.lit(True))

    def compare(batches):
        for table, bounds in sorted_groups(batches, tile):
            ids, sizes, classes, right = (np.asarray(table.column(c)) for c in ("doc_id", "size", "component", "right"))
            maps = table.column("bitmap")
            cross = np.asarray(table.column("cross"))
            found = [np.zeros((2, 0), np.int64)]
            for start, end in zip(bounds[:-1], bounds[1:]):
                if end - start > 1 and (classes[start:end] != classes[start]).any():
                    i, j = _close_pairs(sizes[start:end], classes[start:end], maps[int(start) : int(end)], right[start:end] if cross[start] else None, percent)
                    found.append(np.sort([ids[start + i], ids[start + j]], axis=0))
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    tile = ["key", "lower", "i", "j", "cross"]
    tiles = few.union(own).union(lower).union(upper)
    return tiles.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(compare, "a long, b long").distinct()


def _close_pairs(sizes, classes, maps, right, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows (i, j) of different classes whose overlap, bounded by bitmaps, may reach the threshold.

    With ``right``, only pairs of a row outside and one inside that mask count.
    """
    maps = [np.frombuffer(m.as_buffer(), np.uint64) for m in maps]
    widths = np.array([len(m) for m in maps])
    rows_i, rows_j = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for width in np.unique(widths):
        # Rows of this width meet each other and larger sets, whose bitmaps fold
        # onto this width, since widths are powers of two.
        largest = sizes[widths == width].max()
        near = np.flatnonzero((widths >= width) & (percent * sizes <= 100 * largest))
        bits = np.stack([np.bitwise_or.reduce(maps[k].reshape(-1, width)) for k in near])
        wider = widths[near] > width
        for at in np.flatnonzero(~wider):
            i = near[at]
            apart = (wider | (near > i)) & (classes[near] != classes[i])
            apart &= 100 * np.minimum(sizes[near], sizes[i]) >= percent * np.maximum(sizes[near], sizes[i])
            if right is not None:
                apart &= right[near] != right[i]
            others = np.flatnonzero(apart)
            if len(others):
                total = sizes[near[others]] + sizes[i]
                overlap = (total - np.bitwise_count(bits[others] ^ bits[at]).sum(axis=1, dtype=np.int64)) // 2
                j = near[others[100 * overlap >= percent * (total - overlap)]]
                rows_i.append(np.full(len(j), i))
                rows_j.append(j)
    return np.concatenate(rows_i), np.concatenate(rows_j)


def _partners(sets: list[np.ndarray], copies: np.ndarray, right: np.ndarray | None, percent: int) -> np.ndarray:
    """Of each set, the copies of all others that are similar to it; with ``right``, of those across that mask."""
    sizes = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    again = flat[1:] == flat[:-1]
    common = np.concatenate((again, [False])) | np.concatenate(([False], again))
    column = np.cumsum(np.concatenate(([True], ~again)) & common)[common] - 1
    owner = owner[common]
    shared = np.zeros((len(sets), len(sets)), np.float32)  # exact below 2^24
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        start, end = np.searchsorted(column, (at, at + 4096))
        block = np.zeros((len(sets), int(column[end - 1]) - at + 1), np.float32)
        block[owner[start:end], column[start:end] - at] = 1
        shared += block @ block.T
    shared = shared.astype(np.int64)
    close = 100 * shared >= percent * (sizes[:, None] + sizes - shared)
    np.fill_diagonal(close, False)
    if right is not None:
        close &= right[:, None] != right
    return close @ copies


def _link_counts(docs: DataFrame, heads: DataFrame, classes: DataFrame, n: int, percent: int) -> DataFrame:
    """(size, d1, d2, n_links): how many other documents each distinct set of ``heads`` links to."""
    placed = heads.join(classes, heads["head"] == classes["id"]).select("size", "d1", "d2", F.col("head").alias("doc_id"), "copies", "component")
    groups = placed.groupBy("component").agg(F.count("*").alias("members"), F.sum("size").alias("grams_in_all")).where("members > 1")
    cells = F.greatest(F.ceil(F.col("members") / TILE), F.ceil(F.col("grams_in_all") / TILE_GRAMS)).cast("int")
    placed = materialize(placed.join(groups.select("component", cells.alias("cells")), "component"))

    def digested(batches):
        for batch in batches:
            digests = [_digest(np.frombuffer(g.as_buffer(), np.uint64)) for g in batch.column("grams")]
            d1, d2 = (pa.array([int(d[k]) for d in digests], pa.int64()) for k in range(2))
            yield pa.RecordBatch.from_arrays([*batch.columns, d1, d2], ["doc_id", "size", "grams", "d1", "d2"])

    sets = ngram_sets(docs.join(placed.select("doc_id").distinct(), "doc_id", "left_semi"), n)
    sets = sets.mapInArrow(digested, "doc_id long, size long, grams binary, d1 long, d2 long").join(placed, ["doc_id", "size", "d1", "d2"])
    sets = sets.withColumn("cell", F.pmod("d1", F.col("cells")).cast("int")).withColumn("other", F.explode(F.expr("sequence(0, cells - 1)")))
    sets = sets.select("component", F.least("cell", "other").alias("i"), F.greatest("cell", "other").alias("j"), (F.col("cell") > F.col("other")).alias("right"), "size", "d1", "d2", "copies", "grams")

    def count(batches):
        for table, bounds in sorted_groups(batches, tile):
            i, j, right, copies, d1, d2 = (np.asarray(table.column(c)) for c in ("i", "j", "right", "copies", "d1", "d2"))
            grams, rows, found = table.column("grams"), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for start, end in zip(bounds[:-1], bounds[1:]):
                # Rows that repeat a document stand here once each, but are in its copies already.
                own = start + np.unique(np.stack((d1[start:end], d2[start:end])), axis=1, return_index=True)[1]
                if len(own) > 1:
                    sets = [np.frombuffer(grams[int(k)].as_buffer(), np.uint64) for k in own]
                    rows.append(own)
                    found.append(_partners(sets, copies[own], right[own] if i[start] != j[start] else None, percent))
            rows = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays([pa.array(np.asarray(table.column("size"))[rows]), pa.array(d1[rows]), pa.array(d2[rows]), pa.array(np.concatenate(found))], ["size", "d1", "d2", "partners"])

    tile = ["component", "i", "j"]
    partners = sets.repartition(*tile).sortWithinPartitions(*tile).mapInArrow(count, "size long, d1 long, d2 long, partners long")
    partners = partners.groupBy("size", "d1", "d2").agg(F.sum("partners").alias("partners"))
    return heads.join(partners, ["size", "d1", "d2"], "left").select("size", "d1", "d2", (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"))


def ngram_classes(docs: DataFrame, n: int = 5, percent: int = 80, count_links: bool = True) -> DataFrame:
    """(doc_id, n_shingles, n_links, component_id) of every row of ``docs`` (doc_id, text).

    component_id is the least doc_id reachable over links; n_links counts all
    other rows similar enough, and is left out without ``count_links``.  A text
    without words, or null, has no n-grams and is its own class.  Rows that
    repeat a doc_id each count as a text of it, and are returned each; a null
    doc_id takes part in no link.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    summaries = materialize(_summaries(docs, n))
    own = summaries.where("block IS NULL").drop("block", "counts")
    linkable = own.where("size > 0 AND doc_id IS NOT NULL")
    heads = linkable.groupBy("size", "d1", "d2").agg(F.min("doc_id").alias("head"), F.count("*").alias("copies"))
    keyed = docs.join(heads.select(F.col("head").alias("doc_id")).distinct(), "doc_id", "left_semi")
    keyed = materialize(_keys(keyed, n, percent, _rarity(summaries)))

    met = materialize(_met_postings(keyed))
    stars = met.where("doc_id <> least").select(F.col("least").alias("a"), F.col("doc_id").alias("b")).distinct()
    links = materialize(_verified(materialize(_possible(stars, keyed, percent)), docs, n, percent))
    classes = materialize(connected_components(links))

    labelled = met.join(classes, met["doc_id"] == classes["id"], "left").select("key", "doc_id", F.coalesce("component", "doc_id").alias("component"))
    mixed = labelled.groupBy("key").agg(F.min("component").alias("c1"), F.max("component").alias("c2")).where("c1 < c2").select("key")
    contested = labelled.join(mixed, "key", "left_semi").join(keyed.select("doc_id", "size", F.col("outline").alias("bitmap")), "doc_id")
    rest = _tile_pairs(contested, percent).join(stars, ["a", "b"], "left_anti")
    links = links.union(_verified(materialize(_possible(rest, keyed, percent)), docs, n, percent))

    same = linkable.join(heads, ["size", "d1", "d2"]).where("doc_id <> head").select(F.col("head").alias("a"), F.col("doc_id").alias("b"))
    links = materialize(links.union(same).distinct())
    classes = materialize(connected_components(links))
    found = own.join(classes, own["doc_id"] == classes["id"], "left").withColumn("component_id", F.coalesce("component", "doc_id"))
    if not count_links:
        return found.select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    counts = _link_counts(docs, heads, classes, n, percent)
    n_links = F.when(F.col("doc_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0)))
    return found.join(counts, ["size", "d1", "d2"], "left").select("doc_id", F.col("size").alias("n_shingles"), n_links.alias("n_links"), "component_id")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of near-duplicate documents: five-word shingles, similarity of 0.8 or more."""
    return ngram_classes(spark.read.parquet(table_path(folder, "documents")))


def first_of_each_class(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` without the near copies: of each class the row with the least doc_id stays.

    Rows that repeat a doc_id, or whose doc_id is null, all stay with it.
    """
    classes = ngram_classes(docs, n, percent, count_links=False).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(classes, "doc_id", "left_anti")
