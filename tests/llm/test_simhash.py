"""Fingerprints and their classes against plain versions."""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from talkback.llm import simhash
from tests.llm.conftest import prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(run, seed=42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_classes(fps):
    """Least member reachable from each fingerprint, comparing all pairs."""
    near = np.bitwise_count(fps[:, None] ^ fps[None, :]) <= 3
    least = np.arange(len(fps))
    while True:
        found = np.where(near, least[None, :], len(fps)).min(axis=1)
        if (found == least).all():
            return least
        least = found


def connected(spark, fps):
    """Classes of ``fps`` by the links that the index finds."""
    links = simhash.fingerprint_links(spark.createDataFrame([(int(x),) for x in fps.view(np.int64)], "fp long")).collect()
    at = {int(x): k for k, x in enumerate(fps.view(np.int64))}
    least = list(range(len(fps)))

    def root(k):
        while least[k] != k:
            k = least[k]
        return k

    for a, b in links:
        a, b = sorted((root(at[a]), root(at[b])))
        least[b] = a
    return np.array([root(k) for k in range(len(fps))])


def scattered(draw, groups, members, flips):
    """Distinct fingerprints, each some bits away from one of a few centres."""
    centres = draw.randint(0, 2**63, groups).astype(np.uint64) * np.uint64(2) + np.uint64(1)
    fps = centres[draw.randint(0, groups, members)]
    for _ in range(flips):
        fps = fps ^ (np.uint64(1) << draw.randint(0, 64, members).astype(np.uint64))
    return np.unique(fps)


def test_links_connect_what_all_pairs_connect(spark):
    draw = np.random.RandomState(5)
    fps = scattered(draw, 40, 1500, 4)
    assert (connected(spark, fps) == plain_classes(fps)).all()


def test_crowded_entries_are_cut_again(spark):
    draw = np.random.RandomState(6)
    fps = np.unique(np.concatenate([scattered(draw, 1, 900, 3), np.uint64(2**62) + np.arange(5000, dtype=np.uint64) * np.uint64(5)]))
    assert (connected(spark, fps) == plain_classes(fps)).all()


def test_documents_match_plain_version(spark, odd_documents, no_documents):
    rows = [(i, prose(i // 4, 150).replace("river", "lake", i % 4) if i % 5 else prose(i, 40)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd_documents.where("doc_id IS NOT NULL").select(F.col("doc_id") + 1000, "text"))
    source = {r.doc_id: r.text for r in docs.collect()}
    got = simhash.simhash_classes(docs).collect()
    assert len(got) == docs.count()
    texts = sorted((i, plain_fingerprint(t)) for i, t in source.items() if i != 1007)  # id 1007 has two texts
    fps = np.array([f for _, f in texts], np.uint64)
    want = {i: (f"{f:016x}", texts[k][0]) for (i, f), k in zip(texts, plain_classes(fps))}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got if r.doc_id != 1007} == want
    assert {r.fingerprint for r in got if r.doc_id in (1004, 1005, 1006)} == {"0" * 16}
    assert simhash.simhash_classes(odd_documents).count() == 13
    assert simhash.simhash_classes(no_documents).count() == 0
