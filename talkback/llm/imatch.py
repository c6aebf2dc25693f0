"""I-Match fingerprints: hashes of a document's terms within random lexicons.

Terms count by document frequency over the whole corpus, and only those in a
band of inverse document frequency matter: very common terms say nothing and
very rare ones are often typing errors.  Each of several random lexicons
keeps a share of the band's terms; the hash of a document's sorted distinct
terms within a lexicon survives edits that miss the lexicon.  The share
halves from level to level, and a document is hashed at the levels where it
has about half a term a lexicon, so long and short texts stand edits alike.

A fingerprint is the level as two hex digits and six hex digits for each
lexicon of that level and the next, zeros for a lexicon without terms.
"""

from __future__ import annotations

import hashlib
from math import log2

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback.llm.sketch import Counters, summed_counters
from talkback.llm.words import hashed_words, mix
from talkback.session import table_path

#: Lexicons of each level.
LEXICONS = 24
#: Share of documents that a term of the band occurs in, from and to.
BAND = (0.0005, 0.05)
#: Counters of document frequencies, which bound the memory at any size of corpus.
COUNTERS = 1 << 20
_SEEDS = mix(np.arange(1, LEXICONS + 1, dtype=np.uint64))[:, None]


def idf_band(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Mask of the term counters whose share of documents lies in ``band``."""

    def run(batches):
        counters, n = Counters(COUNTERS), 0
        for batch in batches:
            n += batch.num_rows
            for _, words, first in hashed_words(batch.column(0)):
                for a, b in zip(first, first[1:]):
                    counters.add(np.unique(words[a:b]))
        blocks = [(-1, np.full(1, n, np.int32).tobytes()), *counters.blocks()]
        for block, counts in blocks:
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([counts], pa.binary())], ["block", "counts"])

    parts = docs.select(F.col("text").cast("string")).mapInArrow(run, "block int, counts binary")
    counts = summed_counters(parts.where("block >= 0"), COUNTERS)
    n = docs.count()
    return (counts >= max(1, band[0] * n)) & (counts <= max(1, band[1] * n))


def fingerprint(words: np.ndarray, band: np.ndarray) -> tuple[int, np.ndarray]:
    """(level, hashes of two levels by lexicon) of a text's word hashes; 0 stands for no term.

    A text without any term of the band is taken by all its terms.
    """
    terms = np.unique(words)
    within = terms[band[(terms % np.uint64(COUNTERS)).astype(np.int64)]]
    terms = within if len(within) else terms
    if not len(terms):
        return 0, np.zeros((2, LEXICONS), np.uint64)
    level = round(log2(2 * len(terms)))
    draws = mix(terms + _SEEDS)
    hashes = []
    for each in (level, level + 1):
        kept = draws < np.uint64(2**64 - 1 >> each)
        digest = mix(np.where(kept, draws, 0).sum(axis=1, dtype=np.uint64)) & np.uint64(0xFFFFFF)
        hashes.append(np.where(kept.any(axis=1), np.maximum(digest, 1), 0))
    return level, np.stack(hashes)


def likeness(x: tuple[int, np.ndarray], y: tuple[int, np.ndarray]) -> float:
    """Share of equal hashes among the lexicons that hold terms of either, 0 to 1, at a common level.

    Fingerprints without a common level, of texts very different in length,
    have none; two texts without words are equal.
    """
    (i, a), (j, b) = x, y
    if abs(i - j) > 1:
        return 0.0
    a, b = (a[1], b[0]) if j > i else (a[0], b[1]) if i > j else (a.ravel(), b.ravel())
    used = (a > 0) | (b > 0)
    return float((a == b)[used].mean()) if used.any() else float(i == j)


def _text(mark: tuple[int, np.ndarray]) -> str:
    return f"{mark[0]:02x}" + "".join(f"{h:06x}" for h in mark[1].ravel().tolist())


def with_successors(docs: DataFrame, ranges: int) -> DataFrame:
    """Rows (part, guest, doc_id, text) of which each is followed by its successor in doc_id order.

    Documents are cut into ``ranges`` parts by quantiles of doc_id; the first
    document of each part is also the last row, as a guest, of the part
    before, and the first of all that of the last part.  So no task sorts the
    whole table.  Null ids come first.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("at"))
    cuts = docs.agg(F.percentile_approx("at", [k / ranges for k in range(1, ranges)] or [0.5], 100 * ranges)).first()[0] or []
    spark = docs.sparkSession
    part = F.aggregate(F.array(*map(F.lit, sorted(set(cuts)))), F.lit(0), lambda n, cut: n + (F.col("at") >= cut).cast("int")) if cuts else F.lit(0)
    docs = docs.withColumn("part", part)
    firsts = sorted((r.part, r.first) for r in docs.groupBy("part").agg(F.min("at").alias("first")).collect())  # a row a part
    guests = [(firsts[k - 1][0], first) for k, (_, first) in enumerate(firsts)]
    guests = spark.createDataFrame(guests, "host int, at long")
    visiting = docs.join(F.broadcast(guests), "at").select(F.col("host").alias("part"), F.lit(True).alias("guest"), "doc_id", "text", "at")
    rows = docs.select("part", F.lit(False).alias("guest"), "doc_id", "text", "at").union(visiting)
    order = ["part", "guest", "at", F.xxhash64("text")]
    return rows.repartition(ranges, "part").sortWithinPartitions(*order).drop("at")


def edited_fingerprints(docs: DataFrame, band: tuple[float, float] = BAND) -> DataFrame:
    """How fingerprints stand an edit, for every row of ``docs`` (doc_id, text).

    The edited text has its last quarter replaced by as much of the start of
    the next document by doc_id (of the first, after the last).  near_edited
    and near_next are the likeness of the text's fingerprint to the edited
    text's and to the next document's.  A null text is empty; rows with equal
    ids follow each other; other columns are ignored.
    """
    spark = docs.sparkSession
    mask = spark.sparkContext.broadcast(idf_band(docs, band))
    rows = with_successors(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))

    def marks(texts: list[str]) -> list[tuple[int, np.ndarray]]:
        found = []
        for _, words, first in hashed_words(pa.array(texts, pa.string())):
            found += [fingerprint(words[a:b], mask.value) for a, b in zip(first, first[1:])]
        return found

    def run(batches):
        guest, ids, texts = [], [], []
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                piece = batch.slice(start, 256)
                guest += piece.column(1).to_pylist()
                ids += piece.column(2).to_pylist()
                texts += [t or "" for t in piece.column(3).to_pylist()]
                own = [k for k in range(len(ids) - 1) if not guest[k]]
                edited = [texts[k][: len(texts[k]) - len(texts[k]) // 4] + texts[k + 1][: len(texts[k]) // 4] for k in own]
                plain, changed = marks(texts), marks(edited)
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "doc_id": ids[k],
                            "n_chars": len(texts[k]),
                            "edited_sha256": hashlib.sha256(text.encode("utf-8")).hexdigest(),
                            "fingerprint": _text(plain[k]),
                            "edited_fingerprint": _text(mark),
                            "near_edited": likeness(plain[k], mark),
                            "near_next": likeness(plain[k], plain[k + 1]),
                        }
                        for k, text, mark in zip(own, edited, changed)
                    ],
                    schema,
                )
                guest, ids, texts = guest[-1:], ids[-1:], texts[-1:]

    texts = ("edited_sha256", "fingerprint", "edited_fingerprint")
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), *((c, pa.string()) for c in texts), ("near_edited", pa.float64()), ("near_next", pa.float64())])
    return rows.mapInArrow(run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how alike they stay after an edit."""
    return edited_fingerprints(spark.read.parquet(table_path(folder, "documents")))
