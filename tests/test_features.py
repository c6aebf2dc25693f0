"""Text features: tokens, stop words, hashed buckets and IDF weights."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.feature import IDF

from talkback.functions.text import words
from talkback.operators import features


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 x86 32-bit in plain Python, written out for the test."""
    c1, c2, mask = 0xCC9E2D51, 0x1B873593, 0xFFFFFFFF
    h = seed
    n = len(data) // 4 * 4
    for i in range(0, n, 4):
        k = int.from_bytes(data[i : i + 4], "little")
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
        h = ((h << 13) | (h >> 19)) & mask
        h = (h * 5 + 0xE6546B64) & mask
    k = 0
    tail = data[n:]
    if len(tail) >= 3:
        k ^= tail[2] << 16
    if len(tail) >= 2:
        k ^= tail[1] << 8
    if len(tail) >= 1:
        k ^= tail[0]
        k = (k * c1) & mask
        k = ((k << 15) | (k >> 17)) & mask
        k = (k * c2) & mask
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & mask
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & mask
    h ^= h >> 16
    signed = h - (1 << 32) if h & 0x80000000 else h
    return signed % 65536


@pytest.mark.parametrize(
    "text,tokens",
    [("Ciao  Mondo!", ["ciao", "", "mondo!"]), (" a b  ", ["", "a", "b"]), ("", [""]), ("   ", []), ("È<br>Così", ["è<br>così"]), ("a b", ["a b"])],
)
def test_tokenizer_edges(spark, text, tokens):
    df = spark.createDataFrame([(text,)], "comment STRING")
    assert features.tokenize(df).first().words == tokens


def test_stop_words_ignore_case_and_keep_order(spark):
    df = spark.createDataFrame([(["NON", "bello", "", "bello", "non,"],)], "words ARRAY<STRING>")
    assert features.remove_stop_words(df).first().filtered_words == ["bello", "", "bello", "non,"]
    assert len(features.stop_words()) == 279


def test_known_buckets(spark):
    df = spark.createDataFrame([(0, "ciao bello brutto")], "k INT, comment STRING").unionByName(
        spark.createDataFrame([(1, "")], "k INT, comment STRING")
    )
    got = {(r.k, r.bucket) for r in features.term_frequencies(df, ["k"]).collect()}
    assert got == {(0, 39246), (0, 6023), (0, 62562), (1, 52572)}


def test_buckets_match_plain_murmur3_and_sum_to_token_count(spark):
    texts = ["Questo è un video bellissimo!!", "tanto  spazio\tqui", "emoji 🔥 e accenti é", "ok ok ok", ""]
    df = spark.createDataFrame(list(enumerate(texts)), "k INT, comment STRING")
    tf = features.term_frequencies(df, ["k"]).collect()
    tokens = features.filtered_tokens(df).select("k", "filtered_words").collect()
    for row in tokens:
        expect: dict[int, float] = {}
        for t in row.filtered_words:
            b = murmur3_32(t.encode("utf-8"))
            expect[b] = expect.get(b, 0.0) + 1.0
        got = {r.bucket: r.tf for r in tf if r.k == row.k}
        assert got == expect
        assert sum(got.values()) == len(row.filtered_words)


def test_idf_weights_formula_and_min_doc_freq(spark):
    # Ten documents: "alfa" in all ten, "beta" in five, "gamma" in four.
    docs = []
    for i in range(10):
        toks = ["alfa"] + (["beta"] if i < 5 else []) + (["gamma"] if i < 4 else [])
        docs.append((str(i), " ".join(toks)))
    df = spark.createDataFrame(docs, "id STRING, comment STRING")
    w = {r.bucket: (r.doc_freq, r.weight) for r in features.idf_weights(df, min_doc_freq=5).collect()}
    b = {t: murmur3_32(t.encode()) for t in ("alfa", "beta", "gamma")}
    assert w[b["alfa"]] == (10, 0.0)
    assert w[b["beta"]][0] == 5 and w[b["beta"]][1] == pytest.approx(math.log(11 / 6), abs=0)
    assert w[b["gamma"]] == (4, 0.0)


def test_idf_weights_equal_spark_ml_idf(spark):
    texts = [("a", "uno due tre"), ("b", "due tre"), ("c", "tre quattro"), ("d", "tre"), ("e", "cinque sei sei")]
    df = spark.createDataFrame(texts, "id STRING, comment STRING")
    ours = {r.bucket: r.weight for r in features.idf_weights(df, min_doc_freq=2).collect()}
    tf = features.hashing_tf().transform(features.filtered_tokens(df))
    model = IDF(inputCol="tf", outputCol="x", minDocFreq=2).fit(tf)
    for bucket, weight in ours.items():
        assert model.idf[bucket] == weight


def test_words_split_letters_and_digits(spark):
    df = spark.createDataFrame([("Ciao, MONDO! 42volte é ok",), (None,)], "t STRING")
    got = [r.w for r in df.select(words("t").alias("w")).collect()]
    assert got[0] == ["ciao", "mondo", "42volte", "e", "ok"]
    assert got[1] is None


def test_document_frequencies_count_rows_once(spark):
    df = spark.createDataFrame([("1", "bello bello"), ("2", "Bello"), ("3", "brutto")], "id STRING, comment STRING")
    got = {r.term: r.docs for r in features.document_frequencies(df).collect()}
    assert got == {"bello": 2, "brutto": 1}


def test_tfidf_entries_zero_for_unseen_buckets(spark):
    tf = spark.createDataFrame([(0, 1, 2.0), (0, 7, 1.0)], "k INT, bucket INT, tf DOUBLE")
    weights = spark.createDataFrame([(1, 3, 0.5)], "bucket INT, doc_freq BIGINT, weight DOUBLE")
    got = {r.bucket: r.value for r in features.tfidf_entries(tf, weights).collect()}
    assert got == {1: 1.0, 7: 0.0}
