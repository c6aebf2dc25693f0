"""Byte-level BPE: encode texts into token ids by merge ranks, and decode them.

Each match of the split pattern (a pre-token) is merged on its own.  Where a
merge is possible, the position of its left part waits in the bucket of the
merge's rank; a two-level bitmap over all ranks finds the lowest waiting
rank by find-first-set, so n bytes take O(n) queue steps and
megabyte-long pre-tokens stay cheap.  Neighbours are a linked list; entries
whose parts have since been merged are skipped.  The distinct pre-tokens of
a batch go through one queue together.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkback.session import table_path

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens whose ids a worker keeps; a longer one than CACHED_CHARS is never kept.
CACHE_SIZE, CACHED_CHARS = 500_000, 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file of lines ``base64(token) rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}


class Encoder:
    """Encodes texts, remembering the ids of short pre-tokens."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> None:
        self.ranks, self.split = ranks, regex.compile(pattern)
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.double = np.full(65536, -1)
        for token, rank in ranks.items():
            if len(token) == 2:
                self.double[token[0] << 8 | token[1]] = rank
        self.cache: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        pieces = [self.split.findall(text) for text in texts]
        new = list({piece for found in pieces for piece in found if piece not in self.cache})
        if len(self.cache) + len(new) > CACHE_SIZE:
            self.cache.clear()
            new = list({piece for found in pieces for piece in found})
        known = dict(zip(new, self.merge([piece.encode("utf-8") for piece in new])))
        known.update((piece, np.int32(self.ranks[raw]).tobytes()) for piece in new if (raw := piece.encode("utf-8")) in self.ranks)
        long = {piece: ids for piece, ids in known.items() if len(piece) > CACHED_CHARS}
        self.cache.update(known)
        ids = [np.frombuffer(b"".join(map(self.cache.__getitem__, found)), np.int32) for found in pieces]
        for piece in long:
            del self.cache[piece]
        return ids

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids (int32) of each pre-token: its lowest-ranked, leftmost pair of neighbours merges first.

        All pre-tokens share one queue; no pair crosses from one to the next,
        so each sees its own pairs in rank order.
        """
        if not pieces:
            return []
        find = self.ranks.get
        data = b"".join(pieces)
        n = len(data)
        raw = np.frombuffer(data, np.uint8)
        firsts = np.cumsum([0, *map(len, pieces)])
        edge = np.zeros(n + 1, bool)
        edge[firsts] = True
        first_pairs = np.full(n, -1)
        first_pairs[:-1] = self.double[raw[:-1].astype(np.int64) << 8 | raw[1:]]
        first_pairs[edge[1:]] = -1

        order = np.argsort(first_pairs, kind="stable")
        order = order[np.searchsorted(first_pairs[order], 0) :]
        ranks, cuts = np.unique(first_pairs[order], return_index=True)
        buckets = dict(zip(ranks.tolist(), (part.tolist() for part in np.split(order, cuts[1:])))) if len(order) else {}
        top, low = 0, {}  # bit a of top: low[a] is not empty; bit b of low[a]: bucket 256 * a + b is not
        for rank in buckets:
            low[rank >> 8] = low.get(rank >> 8, 0) | 1 << (rank & 255)
            top |= 1 << (rank >> 8)

        token, pair, edge = self.single[raw].tolist(), first_pairs.tolist(), edge.tolist()
        ends, before = list(range(1, n + 1)), list(range(-1, n))
        while top:
            high = (top & -top).bit_length() - 1
            bits = low[high]
            rank = high << 8 | (bits & -bits).bit_length() - 1
            low[high] = bits = bits & bits - 1
            if not bits:
                top &= top - 1
            waiting = []
            for start in sorted(buckets.pop(rank)):
                if pair[start] != rank:
                    continue  # stale: one of the two parts has merged elsewhere
                middle = ends[start]
                end = ends[start] = ends[middle]
                token[start], token[middle] = rank, -1
                pair[middle] = pair[start] = -1
                if not edge[end]:
                    before[end] = start
                    longer = find(data[start : ends[end]])
                    if longer is not None:
                        pair[start] = longer
                        waiting.append((longer, start))
                if not edge[start]:
                    left = before[start]
                    longer = pair[left] = find(data[left:end], -1)
                    if longer >= 0:
                        waiting.append((longer, left))
            for rank, start in waiting:
                if rank in buckets:
                    buckets[rank].append(start)
                else:
                    buckets[rank] = [start]
                    low[rank >> 8] = low.get(rank >> 8, 0) | 1 << (rank & 255)
                    top |= 1 << (rank >> 8)
        ids = np.array(token, np.int32)
        alive = np.flatnonzero(ids >= 0)
        cuts = (4 * np.searchsorted(alive, firsts)).tolist()
        joined = ids[alive].tobytes()
        return [joined[a:b] for a, b in zip(cuts, cuts[1:])]


class Decoder:
    """Turns arrays of ids back into bytes by one gather over the joined vocabulary."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.lengths = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def decode(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self.starts[ids] - ends + lengths, lengths)
        return self.data[shift + np.arange(len(shift))].tobytes()


_workers: dict[tuple, object] = {}


def _kept(kind, shared):
    """One encoder or decoder a worker process and vocabulary, so its cache lasts over tasks."""
    key = (kind, shared.value["name"])
    if key not in _workers:
        _workers[key] = kind(shared.value["ranks"])
    return _workers[key]


def _share(spark: SparkSession, path: str):
    return spark.sparkContext.broadcast({"name": path, "ranks": read_ranks(path)})


def _slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterable[pa.RecordBatch]:
    """Smaller batches, which bound what a worker holds besides its input."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def encode_texts(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``docs`` with token_ids array<int> of the whole ``text``; a null or empty text has none.

    Every other column stays, except one already named token_ids, which is
    replaced.  ``ranks_path`` is a rank file on the driver; its content, of
    fixed size, is sent to the tasks.
    """
    shared = _share(docs.sparkSession, ranks_path)
    docs = docs.drop("token_ids")
    schema = T.StructType([*docs.schema.fields, T.StructField("token_ids", T.ArrayType(T.IntegerType()))])
    at = docs.columns.index("text")

    def run(batches):
        encoder = _kept(Encoder, shared)
        for batch in _slices(batches):
            ids = encoder.encode([text or "" for text in batch.column(at).to_pylist()])
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "token_ids"])

    return docs.mapInArrow(run, schema)


def decode_ids(tokens: DataFrame, ranks_path: str) -> DataFrame:
    """``tokens`` with decoded binary: the bytes that token_ids stand for (null: empty)."""
    shared = _share(tokens.sparkSession, ranks_path)
    tokens = tokens.drop("decoded")
    schema = T.StructType([*tokens.schema.fields, T.StructField("decoded", T.BinaryType())])
    at = tokens.columns.index("token_ids")

    def run(batches):
        decoder = _kept(Decoder, shared)
        for batch in _slices(batches):
            ids = [np.asarray(x.values) if x.is_valid else np.zeros(0, np.int32) for x in batch.column(at)]
            decoded = pa.array([decoder.decode(x) for x in ids], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, "decoded"])

    return tokens.mapInArrow(run, schema)


def ranks_file() -> str:
    """The default vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def token_digests(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Per document the number and digest of its token ids, and the digest of the bytes they decode to."""
    path = ranks_path or ranks_file()
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    tokens = decode_ids(encode_texts(docs, path).select("doc_id", "token_ids"), path)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
