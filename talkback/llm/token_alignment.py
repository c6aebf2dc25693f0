"""Alignment of two tokenizers: which of their tokens cover the same bytes.

Both encode each text.  Where a token of each ends at the same byte is a
cut; between neighbouring cuts lies a group, whose tokens are linked.  Cuts
are found by divide and conquer: of each interval the common end nearest to
its middle, by bisection, then those of both halves; an interval without one
is a group.  Links are counted over the corpus by pair of ids, so the counts
tell which id of one tokenizer stands for which of the other.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkback.llm.byte_bpe import SPLIT_PATTERN
from talkback.session import materialize, table_path

#: Text that is aligned at once, in characters; a longer text is aligned alone.
CHUNK = 1 << 19
#: Links of a group beyond which repeated ids are counted before they are paired.
LARGE_GROUP = 1 << 16
#: Pairs of ids whose counts are sent to every task: the most frequent ones.
FREQUENT = 1 << 18

#: A run of white space that is too long for the faster library's pattern.
_LONG_SPACE = re.compile(r"\s{5000}")


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, then from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(rest)}


class ByteLevel:
    """Tokenizer A, from the JSON file of a byte-level BPE whose ids follow the order of its merges."""

    def __init__(self, content: str) -> None:
        alphabet, spec = byte_alphabet(), json.loads(content)
        special = {token["content"] for token in spec["added_tokens"]}
        vocabulary = {token: i for token, i in spec["model"]["vocab"].items() if token not in special}
        ranks = {bytes(map(alphabet.__getitem__, token)): i for token, i in vocabulary.items()}
        merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of this vocabulary do not follow the order of its merges")
        self.fast = tiktoken.Encoding("byte_level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.slow = tokenizers.Tokenizer.from_str(content)
        self.slow.encode_special_tokens = True
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.slow.encode(t, add_special_tokens=False).ids if len(t) >= 5000 and _LONG_SPACE.search(t) else self.fast.encode_ordinary(t) for t in texts]


class Pieces:
    """Tokenizer B, a sentence-piece model that adds a space to each text and falls back to bytes."""

    def __init__(self, content: bytes) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.tokens = [self._raw(i) for i in range(self.model.get_piece_size())]

    def _raw(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode("utf-8")

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


def common_ends(ends: np.ndarray, others: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Which of the rising ``ends`` are among the rising ``others``.

    ``texts`` holds the places just after each text's last end, which both
    sides have.  All intervals of one depth are halved together.
    """
    common = np.zeros(len(ends), bool)
    common[texts - 1] = True
    low, high = np.concatenate(([0], texts[:-1])), texts - 1  # ends from low to high - 1 are yet to be tried
    while len(low := low[(open_ := low < high)]):
        high = high[open_]
        middle, cut = (low + high) // 2, np.full(len(low), -1)
        trying, reach = np.arange(len(low)), 0
        while len(trying):
            first, last = np.maximum(low[trying], middle[trying] - reach), np.minimum(high[trying], middle[trying] + reach + 1)
            sizes = last - first
            starts = np.cumsum(sizes) - sizes
            tried = np.arange(sizes.sum()) + np.repeat(first - starts, sizes)
            hit = others[np.searchsorted(others, ends[tried])] == ends[tried]
            away = np.where(hit, np.abs(tried - np.repeat(middle[trying], sizes)) * 2 + (tried > np.repeat(middle[trying], sizes)), np.iinfo(np.int64).max)
            nearest = np.minimum.reduceat(away, starts)
            found = nearest < np.iinfo(np.int64).max
            side = np.where(nearest[found] & 1, 1, -1)
            cut[trying[found]] = middle[trying[found]] + side * (nearest[found] >> 1)
            whole = (first == low[trying]) & (last == high[trying])
            trying, reach = trying[~found & ~whole], 8 * reach + 1
        halved = cut >= 0
        common[cut[halved]] = True
        low, high = np.concatenate((low[halved], cut[halved] + 1)), np.concatenate((cut[halved], high[halved]))
    return common


class Aligner:
    """Encodes texts with both tokenizers and links the ids of each group."""

    def __init__(self, byte_level: str, pieces: bytes) -> None:
        self.sides = ByteLevel(byte_level), Pieces(pieces)
        self.lengths = [np.array([len(t) for t in side.tokens]) for side in self.sides]
        self.width = len(self.sides[1].tokens)
        # Each id as text, with the sign that follows it within a group and at its end.
        self.labels = [f"{i}{sign}".encode() for side, last in zip(self.sides, "|;") for i in range(len(side.tokens)) for sign in ("," + last)]

    def align(self, texts: list[str]) -> list[tuple]:
        """(n_a, n_b, n_groups, n_links, groups, pairs, links) of each text.

        groups spells out the ids of every group; pairs holds each linked pair
        of ids once, as a * width + b, and links how often it is linked.  All
        is zero or empty for a text that is empty or not restored by both.
        """
        spaced = [" " + t for t in texts]
        encoded = [self.sides[0].encode(spaced), self.sides[1].encode(texts)]
        own = [k for k, t in enumerate(spaced) if texts[k] and all(b"".join(map(s.tokens.__getitem__, e[k])) == t.encode("utf-8") for s, e in zip(self.sides, encoded))]
        rows = [(0, 0, 0, 0, b"", np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(texts)
        if not own:
            return rows
        last = [np.cumsum([len(e[k]) for k in own]) for e in encoded]
        ids = [np.fromiter((i for k in own for i in e[k]), np.int64, int(n[-1])) for e, n in zip(encoded, last)]
        ends = [np.cumsum(lengths[i]) for lengths, i in zip(self.lengths, ids)]
        cuts_a = np.flatnonzero(common_ends(*ends, last[0])) + 1
        cuts = [cuts_a, np.searchsorted(ends[1], ends[0][cuts_a - 1]) + 1]
        sizes = [np.diff(c, prepend=0) for c in cuts]
        groups = np.searchsorted(cuts[0], last[0]) + 1
        text_of = np.repeat(np.arange(len(own)), np.diff(groups, prepend=0))

        pairs, links = self._pairs(ids, cuts, sizes, text_of)
        bounds = np.searchsorted(pairs // (len(self.lengths[0]) * self.width), np.arange(len(own) + 1))
        pairs %= len(self.lengths[0]) * self.width
        labels = self._labels(ids, cuts, sizes)
        n_links = np.add.reduceat(sizes[0] * sizes[1], np.concatenate(([0], groups[:-1])))
        for n, k in enumerate(own):
            before = [int(x[n - 1]) if n else 0 for x in (*last, groups)]
            spelt = b"".join(map(self.labels.__getitem__, labels[before[0] + before[1] : last[0][n] + last[1][n]].tolist()))[:-1]
            a, b = bounds[n : n + 2]
            rows[k] = (int(last[0][n]) - before[0], int(last[1][n]) - before[1], int(groups[n]) - before[2], int(n_links[n]), spelt, pairs[a:b], links[a:b])
        return rows

    def _pairs(self, ids, cuts, sizes, text_of) -> tuple[np.ndarray, np.ndarray]:
        """Sorted (text, a, b) as one number, and how often each is linked."""
        starts = [c - s for c, s in zip(cuts, sizes)]
        base = text_of * len(self.lengths[0])
        amount = sizes[0] * sizes[1]
        small = np.flatnonzero(amount <= LARGE_GROUP)
        owner = np.repeat(small, amount[small])
        place = np.arange(len(owner)) - np.repeat(np.cumsum(amount[small]) - amount[small], amount[small])
        a, b = np.divmod(place, sizes[1][owner])
        keys, links = np.unique((base[owner] + ids[0][starts[0][owner] + a]) * self.width + ids[1][starts[1][owner] + b], return_counts=True)
        for g in np.flatnonzero(amount > LARGE_GROUP):
            (a, in_a), (b, in_b) = (np.unique(i[s[g] : c[g]], return_counts=True) for i, s, c in zip(ids, starts, cuts))
            more = ((base[g] + a)[:, None] * self.width + b).ravel()
            keys, where = np.unique(np.concatenate((keys, more)), return_inverse=True)
            links = np.bincount(where, np.concatenate((links, np.outer(in_a, in_b).ravel())), len(keys)).astype(np.int64)
        return keys, links

    def _labels(self, ids, cuts, sizes) -> np.ndarray:
        """Places in ``self.labels`` of all ids: of each group those of A, then those of B."""
        order = np.zeros(len(ids[0]) + len(ids[1]), np.int64)
        ahead = [cuts[1] - sizes[1], cuts[0]]  # ids of the other side that stand before
        for side in (0, 1):
            label = 2 * ids[side] + 2 * side * len(self.lengths[0])
            label[cuts[side] - 1] += 1
            order[np.arange(len(label)) + np.repeat(ahead[side], sizes[side])] = label
        return order


_aligners: dict[str, Aligner] = {}


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    """Consecutive texts, about CHUNK characters at a time."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > CHUNK:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def align_tokens(docs: DataFrame, byte_level_path: str, pieces_path: str) -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, groups, pairs, links) of every row of ``docs`` (doc_id, text).

    See :meth:`Aligner.align`; groups is text.  The paths name vocabulary
    files on the driver, whose content, of fixed size, is sent to the tasks.
    """
    with open(byte_level_path, encoding="utf-8") as a, open(pieces_path, "rb") as b:
        content = a.read(), b.read()
    shared = docs.sparkSession.sparkContext.broadcast((hashlib.sha256(content[0].encode() + content[1]).hexdigest(), *content))
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, links array<long>"

    def run(batches):
        name, *content = shared.value
        aligner = _aligners[name] = _aligners.get(name) or Aligner(*content)
        for batch in batches:
            at = 0
            for texts in _chunks([t or "" for t in batch.column("text").to_pylist()]):
                columns = list(zip(*aligner.align(texts)))
                lists = [pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, c)]), pa.int32()), pa.array(np.concatenate(c))) for c in columns[5:]]
                values = [batch.column("doc_id").slice(at, len(texts)), *(pa.array(c, pa.int64()) for c in columns[:4]), pa.array(columns[4], pa.string()), *lists]
                yield pa.RecordBatch.from_arrays(values, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "links"])
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """(pair, docs, best): documents that link each pair, and whether no other pair of its A id has more."""
    counts = materialize(aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs")))
    a = F.floor(F.col("pair") / width)
    most = counts.groupBy(a.alias("a")).agg(F.max("docs").alias("most"))  # at most one row per id of A
    return counts.join(F.broadcast(most), a == F.col("a")).select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def _frequent_from(counts: DataFrame) -> int:
    """Least power of two such that at most FREQUENT pairs are linked in that many documents."""
    exponent = F.floor(F.log2("docs")).cast("int")
    amounts = dict(counts.groupBy(exponent).count().collect())  # at most 63 rows
    least = 64
    while least and sum(n for e, n in amounts.items() if e >= least - 1) <= FREQUENT:
        least -= 1
    return 1 << least if least < 63 else 2**63 - 1


def count_alignments(aligned: DataFrame, width: int) -> DataFrame:
    """``aligned`` without pairs and links, with n_best and count_sum, which read every link's count over the corpus.

    n_best counts the links whose pair is in the most documents for its A id,
    count_sum adds up the counts of all links.  The most frequent pairs are
    looked up in a table of bounded size, the others, of which none is in
    many documents, by a join.
    """
    spark = aligned.sparkSession
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = materialize(pair_counts(aligned, width))
    least = _frequent_from(counts)
    top = counts.where(F.col("docs") >= least).orderBy("pair").toPandas()  # at most FREQUENT rows
    shared = spark.sparkContext.broadcast([np.append(top[c].to_numpy(), 0) for c in ("pair", "docs", "best")])
    kept = [f for f in aligned.schema.fields if f.name not in ("pairs", "links")]
    schema = T.StructType([*kept, *T.StructType.fromDDL("n_best long, count_sum long, rare array<struct<pair: long, links: long>>").fields])

    def look_up(batches):
        pairs, docs, best = shared.value
        for batch in batches:
            own, links = (batch.column(c) for c in ("pairs", "links"))
            ends = np.cumsum(np.concatenate(([0], own.value_lengths().to_numpy())))
            own, links = (np.asarray(x.flatten()) for x in (own, links))
            place = np.searchsorted(pairs[:-1], own)
            known = pairs[place] == own
            known &= place < len(pairs) - 1
            figure = lambda values: np.diff(np.concatenate(([0], np.cumsum(np.where(known, links * values[place], 0))))[ends])
            rare = np.concatenate(([0], np.cumsum(~known)))[ends]
            lists = pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.StructArray.from_arrays([pa.array(own[~known]), pa.array(links[~known])], ["pair", "links"]))
            columns = [batch.column(f.name) for f in kept] + [pa.array(figure(best).astype(np.int64)), pa.array(figure(docs).astype(np.int64)), lists]
            yield pa.RecordBatch.from_arrays(columns, schema.names)

    found = materialize(aligned.mapInArrow(look_up, schema))
    rest = found.select("row", F.inline("rare")).join(counts.where(F.col("docs") < least), "pair")
    rest = rest.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("links")).otherwise(0)).alias("more_best"), F.sum(F.col("links") * F.col("docs")).alias("more_sum"))
    total = lambda known, more: (F.col(known) + F.coalesce(more, F.lit(0))).alias(known)
    names = [f.name for f in kept if f.name != "row"]
    return found.join(rest, "row", "left").select(*names, total("n_best", "more_best"), total("count_sum", "more_sum"))


def vocabulary_files(folder: str | None = None) -> tuple[str, str]:
    """The default vocabularies, in ``folder`` or the one that TOKENIZER_DIR names."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the size and digest of its alignment, and how common its links are in the corpus."""
    byte_level, pieces = vocabulary_files()
    width = sentencepiece.SentencePieceProcessor(model_file=pieces).get_piece_size()
    aligned = align_tokens(spark.read.parquet(table_path(folder, "documents")), byte_level, pieces)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    counted = count_alignments(aligned.withColumn("groups_sha256", digest).drop("groups"), width)
    return counted.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
