"""Operators on small hand-made tables, odd rows included."""

from __future__ import annotations

import datetime as dt

import pytest

from talkback import schemas
from talkback.functions.network import ipv4_number
from talkback.functions.shares import sentiment_percentages
from talkback.operators import aggregates, harvest, joins
from talkback.operators.lexicon import lexicon_scores
from talkback.operators.recent import recent_rows
from talkback.operators.requests import drop_transport_fields, keep_post_requests, stamp_ingest_time


def _chart(spark, rows):
    """rows: (response_id, crawl_id, region, [video ids] or None, error message or None)."""
    data = []
    for rid, crawl, region, ids, err in rows:
        items = None if ids is None else [(None, None, v, (None, None, f"title {v}", None, None), None) for v in ids]
        data.append((rid, crawl, region, dt.datetime(2026, 3, 1), "k", None, items, None if err is None else (403, err)))
    return spark.createDataFrame(data, schemas.CHART_RESPONSE)


def _threads(spark, rows):
    """rows: (response_id, crawl_id, region, videoId, [comment texts] or None, error message or None)."""
    data = []
    for rid, crawl, region, vid, texts, err in rows:
        items = None
        if texts is not None:
            items = [(f"c{rid}-{i}", (vid, (f"c{rid}-{i}", ("a", t, t, 0, "2026-03-01T00:00:00Z", None)), 0)) for i, t in enumerate(texts)]
        data.append((rid, crawl, region, vid, dt.datetime(2026, 3, 1), "k", items, None if err is None else (403, err)))
    return spark.createDataFrame(data, schemas.THREAD_RESPONSE)


def test_flatten_missing_or_empty_items_give_no_rows(spark):
    charts = _chart(spark, [(1, 1, "IT", None, "quota"), (2, 1, "IT", [], None), (3, 1, "IT", ["a", "b"], None)])
    rows = harvest.flatten_chart(charts).collect()
    assert [(r.response_id, r.position, r.videoId, r.videoTitle) for r in rows] == [(3, 0, "a", "title a"), (3, 1, "b", "title b")]


def test_first_n_per_response(spark):
    charts = _chart(spark, [(1, 1, "IT", [f"v{i}" for i in range(11)], None)])
    assert harvest.top_videos_per_region(charts, 10).count() == 10
    threads = _threads(spark, [(1, 1, "IT", "v", [f"t{i}" for i in range(101)], None)])
    assert harvest.first_threads_per_video(threads, 100).count() == 100


def test_fetch_errors_are_classified(spark):
    threads = _threads(
        spark,
        [(1, 1, "IT", "a", None, "The video has disabled comments."), (2, 1, "IT", "b", None, "Quota exceeded"), (3, 1, "IT", "c", ["x"], None)],
    )
    got = {r.videoId: r.reason for r in harvest.classify_fetch_errors(threads).collect()}
    assert got == {"a": "comments_disabled", "b": "other"}
    counts = {r.reason: (r.responses, r.videos) for r in harvest.fetch_error_counts(harvest.classify_fetch_errors(threads)).collect()}
    assert counts == {"comments_disabled": (1, 1), "other": (1, 1)}


def test_keep_regions_is_exact(spark):
    charts = _chart(spark, [(1, 1, "IT", ["a"], None), (2, 1, "it", ["b"], None), (3, 1, "IT ", ["c"], None), (4, 1, None, ["d"], None)])
    assert [r.videoId for r in harvest.keep_regions(harvest.flatten_chart(charts)).collect()] == ["a"]


def test_video_in_two_regions_gives_comments_twice(spark):
    charts = _chart(spark, [(1, 1, "IT", ["a"], None), (2, 1, "FR", ["a"], None)])
    threads = _threads(spark, [(10, 1, "IT", "a", ["x", "y"], None), (11, 1, "FR", "a", ["x", "y"], None)])
    records = harvest.harvest_comments(charts, threads, regions=("IT", "FR"))
    assert records.count() == 4
    assert harvest.videos_in_many_regions(charts).collect()[0].regions == 2


def test_harvest_skips_failed_fetches(spark):
    charts = _chart(spark, [(1, 1, "IT", ["a", "b"], None)])
    threads = _threads(spark, [(10, 1, "IT", "a", None, "disabled comments"), (11, 1, "IT", "b", ["ok"], None)])
    rows = harvest.harvest_comments(charts, threads).collect()
    assert [(r.videoId, r.comment) for r in rows] == [("b", "ok")]


def test_harvested_comment_counts_zero_for_failed_videos(spark):
    threads = _threads(spark, [(1, 1, "IT", "a", None, "boom"), (2, 1, "IT", "b", ["x", "y"], None), (3, 2, "IT", "b", ["x"], None)])
    got = {r.videoId: (r.fetches, r.comments, r.distinct_comments) for r in harvest.harvested_comment_counts(threads).collect()}
    assert got["a"] == (0, 0, 0)
    assert got["b"][:2] == (2, 3)


def test_latest_chart_per_region_breaks_ties_by_response_id(spark):
    charts = _chart(spark, [(1, 1, "IT", ["old"], None), (2, 1, "IT", ["new"], None), (3, 1, "IT", [], None)])
    assert [r.videoId for r in harvest.latest_chart_per_region(charts).collect()] == ["new"]


def _requests(spark, methods):
    rows = []
    for i, m in enumerate(methods):
        http = None if m == "no-http" else (m, "HTTP/1.1", None)
        rows.append((dt.datetime(2026, 3, 1, 10), "1", http, None, None, None, None, f"v{i}", "t", "2026-03-01T09:00:00Z", "c", None, None))
    return spark.createDataFrame(rows, schemas.REQUEST_EVENT)


def test_only_exact_post_survives(spark):
    df = _requests(spark, ["POST", "post", "GET", None, "POST ", "no-http"])
    assert keep_post_requests(df).count() == 1


def test_stamp_ingest_time(spark):
    df = _requests(spark, ["POST"])
    assert stamp_ingest_time(df).first().created_at == dt.datetime(2026, 3, 1, 10)
    assert stamp_ingest_time(df, overwrite=False).first().created_at == dt.datetime(2026, 3, 1, 9)
    assert stamp_ingest_time(df).columns[0] == "created_at" and "received_at" not in stamp_ingest_time(df).columns
    assert drop_transport_fields(df).columns == ["received_at", "videoId", "videoTitle", "created_at", "comment", "message", "tags"]


def test_per_batch_percentages(spark):
    scored = spark.createDataFrame([("a", 1.0), ("a", 0.0), ("a", 1.0), (None, 1.0)], "videoId STRING, prediction DOUBLE")
    rows = aggregates.attach_video_counts(scored).collect()
    assert len(rows) == 3
    r = rows[0]
    assert (r.positive_comments, r.negative_comments) == (2, 1)
    assert r.positive_percentage == 2 / 3 * 100 and r.negative_percentage == 1 / 3 * 100


def test_percentages_of_empty_group_are_null(spark):
    df = spark.createDataFrame([(0, 0)], "positive_comments BIGINT, negative_comments BIGINT")
    r = sentiment_percentages(df).first()
    assert r.positive_percentage is None and r.negative_percentage is None


def test_term_counts_count_messages_once(spark):
    df = spark.createDataFrame([("Bello bello!",), ("bello",), ("brutto",), (None,)], "comment STRING")
    assert {r.term: r.comments for r in aggregates.term_counts(df).collect()} == {"bello": 2, "brutto": 1}
    top = aggregates.top_terms(df, k=1).collect()
    assert [(r.term, r.comments, r.rank) for r in top] == [("bello", 2, 1)]


def test_distinct_texts_per_video(spark):
    rows = [("hot", f"t{i % 50}") for i in range(3000)] + [("cold", "same")] * 5 + [("cold", None)]
    df = spark.createDataFrame(rows, "videoId STRING, comment STRING")
    got = {r.videoId: (r.messages, r.distinct_comments) for r in aggregates.distinct_texts_per_video(df).collect()}
    assert got == {"hot": (3000, 50), "cold": (6, 1)}
    many = spark.createDataFrame([("v", f"text {i}") for i in range(5000)], "videoId STRING, comment STRING")
    assert aggregates.distinct_texts_per_video(many).first().distinct_comments == 5000


def test_lexicon_scores(spark):
    lex = spark.createDataFrame([("bello", 2.0), ("brutto", -3.0), ("non", -0.5)], schemas.LEXICON)
    df = spark.createDataFrame([(1, "Bello BELLO brutto"), (2, "niente qui"), (3, None), (4, ""), (5, "non bello")], "k INT, comment STRING")
    got = {r.k: (r.score, r.sentiment) for r in lexicon_scores(df, lex, keys=["k"]).collect()}
    assert got == {1: (1.0, "positive"), 2: (0.0, "neutral"), 3: (0.0, "neutral"), 4: (0.0, "neutral"), 5: (1.5, "positive")}
    joined = {r.k: r.score for r in lexicon_scores(df, lex, keys=["k"], max_inline_terms=1).collect()}
    assert joined == {k: v[0] for k, v in got.items()}


@pytest.mark.parametrize(
    "ip,number",
    [("10.0.0.1", 167772161), ("255.255.255.255", 4294967295), ("010.1.1.1", None), ("999.1.1.1", None), ("10.0.0", None),
     (" 10.0.0.1", None), ("10.0.0.1 ", None), ("10.0.0.1\n", None), ("::1", None), ("", None), (None, None)],
)
def test_ipv4_number(spark, ip, number):
    df = spark.createDataFrame([(ip,)], "ip STRING")
    assert df.select(ipv4_number("ip").alias("n")).first().n == number


def test_locate_edges_and_overlaps(spark):
    ranges = spark.createDataFrame([(167772160, 167772415, "IT", "Roma"), (167837696, 167903231, "FR", None)], schemas.IP_RANGE)
    events = spark.createDataFrame(
        [(1, 167772160), (2, 167772415), (3, 167772416), (4, None), (5, 167880000)], "event_id BIGINT, n BIGINT"
    )
    got = {r.event_id: r.country for r in joins.locate(events, "n", ranges, key="event_id").collect()}
    assert got == {1: "IT", 2: "IT", 3: None, 4: None, 5: "FR"}
    assert not joins.has_overlaps(ranges)
    nested = ranges.unionByName(spark.createDataFrame([(167772200, 167772210, "DE", None)], schemas.IP_RANGE))
    assert joins.has_overlaps(nested)
    events2 = spark.createDataFrame([(1, 167772205), (2, 167772300)], "event_id BIGINT, n BIGINT")
    got2 = {r.event_id: r.country for r in joins.locate(events2, "n", nested, key="event_id").collect()}
    assert got2 == {1: "DE", 2: "IT"}


def test_range_spanning_many_prefixes(spark):
    ranges = spark.createDataFrame([(0, (1 << 24) - 1, "AA", None)], schemas.IP_RANGE)
    events = spark.createDataFrame([(1, 5), (2, (1 << 24) - 1), (3, 1 << 24)], "event_id BIGINT, n BIGINT")
    got = {r.event_id: r.country for r in joins.locate(events, "n", ranges).collect()}
    assert got == {1: "AA", 2: "AA", 3: None}


def test_recent_rows_include_both_ends(spark):
    now = dt.datetime(2026, 3, 1, 12, 0, 0)
    times = [now, now - dt.timedelta(minutes=15), now - dt.timedelta(minutes=15, seconds=1), now + dt.timedelta(milliseconds=999), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "k INT, created_at TIMESTAMP")
    assert sorted(r.k for r in recent_rows(df, now).collect()) == [0, 1, 3]
    assert sorted(r.k for r in recent_rows(df).collect()) == [0, 1, 3]


def test_positive_and_negative_counts_default_to_zero(spark):
    scored = spark.createDataFrame([("a", 1.0), ("b", 0.0)], "videoId STRING, prediction DOUBLE")
    assert {r.videoId: r.positive_comments for r in aggregates.positive_counts(scored).collect()} == {"a": 1, "b": 0}
    assert {r.videoId: r.negative_comments for r in aggregates.negative_counts(scored).collect()} == {"a": 0, "b": 1}


def test_enrich_ip_location(spark):
    ranges = spark.createDataFrame([(167772160, 167772415, "IT", "Roma")], schemas.IP_RANGE)
    events = spark.createDataFrame([(1, "10.0.0.0"), (2, "10.0.0.255"), (3, "10.0.1.0"), (4, "999.1.1.1"), (5, None)], "event_id BIGINT, ip STRING")
    got = {r.event_id: (r.country, r.city) for r in joins.enrich_ip_location(events, ranges).collect()}
    assert got == {1: ("IT", "Roma"), 2: ("IT", "Roma"), 3: (None, None), 4: (None, None), 5: (None, None)}


def test_skew_safe_join_without_broadcast_keeps_every_row(spark):
    rows = [("hot", float(i % 3 == 0)) for i in range(3000)] + [(f"v{i}", float(i % 2)) for i in range(500)] + [(None, 1.0)]
    scored = spark.createDataFrame(rows, "videoId STRING, prediction DOUBLE")
    forced = aggregates.attach_video_counts(scored, max_broadcast_rows=10)
    default = aggregates.attach_video_counts(scored)

    def key(r):
        return (r.videoId, r.prediction, r.positive_comments, r.negative_comments)

    assert sorted(map(key, forced.collect())) == sorted(map(key, default.collect()))
    assert forced.count() == 3500
    hot = forced.where("videoId = 'hot'").select("positive_comments", "negative_comments").distinct().collect()
    assert [(r.positive_comments, r.negative_comments) for r in hot] == [(1000, 2000)]


def test_overlap_check_spans_prefixes(spark):
    wide = spark.createDataFrame([(0, (1 << 20) - 1, "AA", None), (1 << 20, (1 << 21) - 1, "BB", None)], schemas.IP_RANGE)
    assert not joins.has_overlaps(wide)
    inside = wide.unionByName(spark.createDataFrame([(5 << 16, (5 << 16) + 10, "CC", None)], schemas.IP_RANGE))
    assert joins.has_overlaps(inside)


def test_locate_without_broadcast_splits_hot_prefix_and_invalid_addresses(spark):
    ranges = spark.createDataFrame(
        [(167772160, 167772415, "IT", "Roma"), (167772416, 167772671, "FR", None), (3232235520, 3232235775, "DE", "Berlin")], schemas.IP_RANGE
    )
    hot = [(i, 167772160 + (i % 600)) for i in range(3000)]
    rest = [(10000 + i, 3232235520 + i) for i in range(50)] + [(20000 + i, None) for i in range(500)] + [(30000, 1)]
    events = spark.createDataFrame(hot + rest, "event_id BIGINT, n BIGINT")
    forced = {r.event_id: r.country for r in joins.locate(events, "n", ranges, key="event_id", max_broadcast_rows=2).collect()}
    plain = {r.event_id: r.country for r in joins.locate(events, "n", ranges, key="event_id").collect()}
    assert forced == plain and len(forced) == 3551
    assert forced[0] == "IT" and forced[300] == "FR" and forced[599] is None and forced[10000] == "DE" and forced[20000] is None


def test_locate_salts_hot_prefixes_with_many_ranges(spark):
    events = spark.createDataFrame([(i, 167772160 + i % 50) for i in range(500)] + [(500, None), (501, 5)], "k INT, n BIGINT")
    ranges = spark.createDataFrame([(167772160 + i, 167772160 + i, f"c{i}", None) for i in range(40)], schemas.IP_RANGE)
    got = {r.k: r.country for r in joins.locate(events, "n", ranges, max_broadcast_rows=5).collect()}
    assert got == {i: f"c{i % 50}" if i % 50 < 40 else None for i in range(500)} | {500: None, 501: None}


def test_attach_video_title_without_broadcast_matches(spark):
    charts = _chart(spark, [(1, 1, "IT", ["a", "b"], None), (2, 1, "FR", ["a"], None), (3, 2, "IT", ["a", "a"], None)])
    threads = _threads(
        spark,
        [(10, 1, "IT", "a", [f"t{i}" for i in range(300)], None), (11, 1, "FR", "a", ["x"], None), (12, 2, "IT", "a", ["y", "z"], None),
         (13, 1, "IT", "c", ["orphan"], None)],
    )
    flat_threads, flat_items = harvest.flatten_threads(threads), harvest.flatten_chart(charts)

    def key(r):
        return (r.thread_response_id, r.thread_position, r.chart_response_id, r.chart_position, r.videoTitle)

    forced = sorted(map(key, harvest.attach_video_title(flat_threads, flat_items, max_broadcast_rows=1).collect()))
    default = sorted(map(key, harvest.attach_video_title(flat_threads, flat_items).collect()))
    assert forced == default and len(forced) == 300 + 1 + 4


def test_large_lexicon_paths_agree(spark, monkeypatch):
    from talkback.operators import lexicon as lexicon_module

    lex = spark.createDataFrame([("bello", 2.0), ("brutto", -3.0), ("non", -0.5)], schemas.LEXICON)
    rows = [(i, "non " * (i % 4) + ("bello" if i % 3 else "brutto")) for i in range(200)] + [(999, None)]
    df = spark.createDataFrame(rows, "k INT, comment STRING")
    inline = {r.k: r.score for r in lexicon_scores(df, lex, keys=["k"]).collect()}
    joined = {r.k: r.score for r in lexicon_scores(df, lex, keys=["k"], max_inline_terms=1).collect()}
    monkeypatch.setattr(lexicon_module, "fits_broadcast", lambda *a, **k: False)
    salted = {r.k: r.score for r in lexicon_scores(df, lex, keys=["k"], max_inline_terms=1).collect()}
    assert inline == joined == salted
