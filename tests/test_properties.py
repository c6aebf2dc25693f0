"""Property checks: random texts through words, tokens and decoding against plain Python."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from talkback.functions.decode import decode_comments
from talkback.functions.text import words
from talkback.operators import features
from tests.test_features_bruteforce import java_split

# Capital sigma is left out: Java and Python place the final form (ς) by different
# rules, and the jobs follow Java's, as Spark's lower-casing does.
ALPHABET = st.sampled_from(list("ab CiÈé\t\n\r\x0b\x0c  ,.!?0123456789🔥́ςİßÆ"))
TEXTS = st.lists(st.text(alphabet=ALPHABET, max_size=30), min_size=1, max_size=25)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def python_words(text: str) -> list[str]:
    """Maximal runs of letters (L*) and decimal digits (Nd), after lower-casing."""
    import unicodedata

    out, cur = [], []
    for ch in text.lower():
        cat = unicodedata.category(ch)
        if cat.startswith("L") or cat == "Nd":
            cur.append(ch)
        elif cur:
            out.append("".join(cur))
            cur = []
    if cur:
        out.append("".join(cur))
    return out


@SETTINGS
@given(TEXTS)
def test_words_match_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k INT, t STRING")
    got = {r.k: list(r.w) for r in df.select("k", words("t").alias("w")).collect()}
    assert got == {i: python_words(t) for i, t in enumerate(texts)}


@SETTINGS
@given(TEXTS)
def test_tokens_match_whitespace_split(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k INT, comment STRING")
    got = {r.k: list(r.words) for r in features.tokenize(df).select("k", "words").collect()}
    assert got == {i: java_split(t) for i, t in enumerate(texts)}


@SETTINGS
@given(st.lists(st.fixed_dictionaries({"videoId": st.text(max_size=8), "comment": st.text(max_size=20), "videoTitle": st.text(max_size=8)}), min_size=1, max_size=20))
def test_decoding_round_trips_json(spark, records):
    rows = [(0, i, bytearray(json.dumps(r).encode("utf-8"))) for i, r in enumerate(records)]
    df = spark.createDataFrame(rows, "partition INT, offset BIGINT, value BINARY")
    got = {r.offset: (r.videoId, r.comment, r.videoTitle) for r in decode_comments(df).collect()}
    assert got == {i: (r["videoId"], r["comment"], r["videoTitle"]) for i, r in enumerate(records)}


def test_final_sigma_follows_spark_lower_casing(spark):
    df = spark.createDataFrame([(0, "ΟΔΟΣ ΣΟΦΟΣ")], "k INT, comment STRING")
    assert features.tokenize(df).first().words == ["οδος", "σοφος"]
