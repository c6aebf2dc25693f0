"""Token, bucket and IDF jobs against a plain-Python recomputation over real tables."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from talkback.operators.features import stop_words
from talkback.plans import model_jobs, topic_jobs
from tests.conftest import duck, sf_dir
from tests.test_features import murmur3_32

SPLIT = re.compile("[ \t\n\x0b\f\r]")


def java_split(text: str) -> list[str]:
    """Split at each whitespace character and drop trailing empty tokens, as Java's String.split does."""
    parts = SPLIT.split(text.lower())
    if parts == [""]:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def filtered(text: str, stops: set[str]) -> list[str]:
    return [t for t in java_split(text) if t.lower() not in stops]


@pytest.fixture(scope="module")
def comments():
    con = duck(sf_dir("sf0.01"))
    sql = f"WITH {topic_jobs.DECODED_COMMENTS_CTE} SELECT \"partition\", \"offset\", comment FROM decoded WHERE comment IS NOT NULL"
    return {(p, o): c for p, o, c in con.execute(sql).fetchall()}


@pytest.fixture(scope="module")
def training():
    con = duck(sf_dir("sf0.01"))
    return [c for (c,) in con.execute("SELECT comment FROM training_posts WHERE comment IS NOT NULL AND positive IN (0, 1)").fetchall()]


def test_tokens_and_stop_words(spark, comments):
    stops = set(stop_words())
    got = {(r.partition, r.offset): list(r.filtered_words) for r in topic_jobs.remove_stop_words(spark, sf_dir("sf0.01")).collect()}
    assert got == {k: filtered(v, stops) for k, v in comments.items()}


def test_hashed_term_frequencies(spark, comments):
    stops = set(stop_words())
    want = Counter()
    for key, text in comments.items():
        for t in filtered(text, stops):
            want[(key[0], key[1], murmur3_32(t.encode("utf-8")))] += 1
    got = {(r.partition, r.offset, r.bucket): r.tf for r in topic_jobs.hash_term_frequencies(spark, sf_dir("sf0.01")).collect()}
    assert got == {k: float(v) for k, v in want.items()}


def test_document_frequency_and_idf_weights(spark, training):
    stops = set(stop_words())
    docs_by_term = Counter()
    docs_by_bucket = Counter()
    for text in training:
        toks = set(filtered(text, stops))
        docs_by_term.update(toks)
        docs_by_bucket.update({murmur3_32(t.encode("utf-8")) for t in toks})
    folder = sf_dir("sf0.01")
    got_terms = {r.term: r.docs for r in model_jobs.term_document_frequency(spark, folder).collect()}
    assert got_terms == dict(docs_by_term)
    n = len(training)
    got = {r.bucket: (r.doc_freq, r.weight) for r in model_jobs.weight_by_idf(spark, folder).collect()}
    want = {b: (df, math.log((n + 1) / (df + 1)) if df >= 5 else 0.0) for b, df in docs_by_bucket.items()}
    assert got.keys() == want.keys()
    for b, (df, w) in want.items():
        assert got[b][0] == df and got[b][1] == pytest.approx(w, rel=1e-12, abs=1e-15)


def test_tfidf_is_tf_times_weight(spark):
    folder = sf_dir("sf0.01")
    tf = {(r.partition, r.offset, r.bucket): r.tf for r in topic_jobs.hash_term_frequencies(spark, folder).collect()}
    w = {r.bucket: r.weight for r in model_jobs.weight_by_idf(spark, folder).collect()}
    got = {(r.partition, r.offset, r.bucket): r.value for r in model_jobs.comment_tfidf_features(spark, folder).collect()}
    assert got == {k: v * w.get(k[2], 0.0) for k, v in tf.items()}
