"""Decoding comment messages and formatting their times."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from talkback.functions.decode import decode_comments, format_created_at, parse_iso_time, utf8_text


def _messages(spark, values):
    rows = [(0, i, None if v is None else bytearray(v.encode("utf-8"))) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "partition INT, offset BIGINT, value BINARY")


def test_times_parse_and_format_in_utc(spark):
    values = [
        '{"created_at": "2023-06-12T10:15:30.987654321Z"}',
        '{"created_at": "2023-06-12T12:15:30+02:00"}',
        '{"created_at": 1686564930}',
        '{"created_at": "2023-06-12T10:15:30"}',
    ]
    out = decode_comments(_messages(spark, values)).select(format_created_at("created_at").alias("t")).collect()
    assert [r.t for r in out] == ["2023-06-12T10:15:30"] * 4


def test_bad_time_keeps_other_fields(spark):
    out = decode_comments(_messages(spark, ['{"videoId": "a", "comment": "x", "created_at": "nope"}'])).first()
    assert out.created_at is None and out.videoId == "a" and out.comment == "x"


def test_numbers_in_string_fields_give_their_text(spark):
    out = decode_comments(_messages(spark, ['{"videoId": 12, "comment": "c"}'])).first()
    assert out.videoId == "12"


def test_keys_are_case_sensitive_and_extra_keys_ignored(spark):
    out = decode_comments(_messages(spark, ['{"VideoId": "x", "comment": "c", "tags": ["t"]}'])).first()
    assert out.videoId is None and out.comment == "c"


def test_malformed_values_decode_to_all_nulls(spark):
    # Deliberately broken payloads, made up for the test.
    values = ["not json", "[1, 2, 3]", "", None, '{"videoId": "a", "comment": "tronc', '"text"', "42", "{'videoId': 'a'}", '{"videoId": "a"} and more', '{"videoId": "a"}{"videoId": "b"}', '{"videoId": "a"},{"videoId": "b"}']
    rows = decode_comments(_messages(spark, values)).collect()
    for r in rows:
        assert (r.created_at, r.videoTitle, r.comment, r.videoId) == (None, None, None, None)


def test_text_after_a_bracket_is_no_part_of_a_value(spark):
    # Deliberately broken payloads, made up for the test, and two good ones.
    values = ['{"comment": "x"}] junk', '{"comment": "x"}] {}', '{"comment": "x"}]}', '{"comment": "x"}][{"comment": "y"}', '{"comment": "x}]", "t": [{"a": 1}]}', ' {"comment": "x"} ']
    rows = decode_comments(_messages(spark, values)).orderBy("offset").collect()
    assert [r.comment for r in rows] == [None, None, None, None, "x}]", "x"]


def test_numbers_keep_their_characters(spark):
    values = ["1.50", "100000000.0", "0.00001", "-0.10", "1e5", "12345678901234567890123", '"1.50"', "01", "1."]
    texts = [f'{{"a": [7, "\\"comment\\": 3"], "comment": {v}, "videoId": {v}, "created_at": 1772323200.0}}' for v in values]
    rows = decode_comments(_messages(spark, texts)).orderBy("offset").collect()
    want = [*values[:6], "1.50", None, None]
    assert [r.comment for r in rows] == want and [r.videoId for r in rows] == want
    assert {r.created_at for r in rows[:7]} == {dt.datetime(2026, 3, 1)}


def test_parse_iso_time(spark):
    df = spark.createDataFrame([("2026-03-27T00:27:13Z",), ("2026-03-27T02:27:13.5+02:00",), ("garbage",), (None,)], "t STRING")
    got = [r.p for r in df.select(parse_iso_time("t").alias("p")).collect()]
    assert got[0] == dt.datetime(2026, 3, 27, 0, 27, 13)
    assert got[1] == dt.datetime(2026, 3, 27, 0, 27, 13, 500000)
    assert got[2] is None and got[3] is None


def test_utf8_text_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(bytearray(b"ok \xff end"),)], "b BINARY")
    assert df.select(utf8_text(F.col("b")).alias("t")).first().t == "ok � end"


def test_numeric_times_are_epoch_seconds_and_a_time_needs_a_date(spark):
    values = ["1772323200", "1772323200.5", "1.7723232e9", '"12:30:00"', '"1772323200"', "[1]", "true"]
    rows = decode_comments(_messages(spark, [f'{{"created_at": {v}}}' for v in values]), keep=("offset",)).orderBy("offset").collect()
    midnight = dt.datetime(2026, 3, 1)
    assert [r.created_at for r in rows] == [midnight, midnight + dt.timedelta(milliseconds=500), midnight, None, None, None, None]
