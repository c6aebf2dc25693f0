"""Streams over repeated, late and changing comments: orders of arrival, retries and restarts."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from talkback import schemas
from talkback.operators import model as sentiment
from talkback.operators.versions import comment_copies, current_comments
from talkback.plans import live_jobs
from talkback.sinks import search
from talkback.sources.topic import replay_topic
from talkback.streaming import live
from talkback.streaming.runner import run_until_done
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, sf_dir
from tests.test_model import toy_corpus

T0 = dt.datetime(2026, 3, 1, 12)


def land(spark, folder, name, rows, schema):
    """Add one Parquet file to a folder that a stream reads."""
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/_landing/{name}")
    part = next(f for f in os.listdir(f"{folder}/_landing/{name}") if f.endswith(".parquet"))
    os.rename(f"{folder}/_landing/{name}/{part}", f"{folder}/{name}.parquet")


def request(method, video, comment, published="2026-01-01", minute=0, title="t"):
    return (T0 + dt.timedelta(minutes=minute), "1", (method, None, None), None, None, None, None, video, title, published, comment, None, None)


def test_a_repeated_comment_is_published_once(spark, scratch_dir):
    src, topic, checkpoint = (f"{scratch_dir}/{d}" for d in ("requests", "topic", "ck"))
    first = [request("POST", "a", "uno"), request("POST", "a", "uno", minute=1), request("POST", "a", "Uno"), request("post", "a", "due"), request("POST", "a", "uno", None)]
    again = [request("POST", "a", "uno", None, 9000), request("POST", "a", "uno", "2026-01-02"), request("POST", "a", ""), request("POST", None, "x"), request("POST", "a", None), request("POST", "a", "uno", "")]
    for name, rows in (("r0", first), ("r1", again), ("r2", first + again)):  # each run is a restart
        land(spark, src, name, rows, schemas.REQUEST_EVENT)
        stream = spark.readStream.schema(schemas.REQUEST_EVENT).parquet(src)
        run_until_done(live.run_recording_once(stream, topic, checkpoint, available_now=True))
    got = live.recorded_comments(replay_topic(spark, topic, "comments")).collect()
    want = {("a", "2026-01-01", "uno"), ("a", "2026-01-01", "Uno"), ("a", None, "uno"), ("a", "2026-01-02", "uno"), ("a", "2026-01-01", ""), ("a", "", "uno")}
    assert len(got) == len(want) and {(r.videoId, r.published_at, r.comment) for r in got} == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_recorded_comments_are_those_of_the_requests(spark, scale):
    rows = live_jobs.record_comments_once(spark, sf_dir(scale))
    con = duck(sf_dir(scale))
    assert rows_of_spark(rows.select("videoId", "published_at", "comment")) == rows_of_duck(con, live_jobs.RECORD_COMMENTS_ONCE_KEYS_SQL)
    every = rows_of_duck(con, "SELECT DISTINCT videoId, created_at, comment, received_at, videoTitle FROM ingest_requests WHERE http.method = 'POST'")
    assert not rows_of_spark(rows) - every
    assert live_jobs.record_comments_once(spark, sf_dir(scale)).count() == rows.count()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_newest_versions_match_sql_in_any_order_of_crawls(spark, scratch_dir, scale):
    con = duck(sf_dir(scale))
    assert_same_rows(live_jobs.latest_comment_versions(spark, sf_dir(scale)), con, live_jobs.LATEST_COMMENT_VERSIONS_SQL)
    responses = spark.read.schema(schemas.THREAD_RESPONSE).parquet(f"{sf_dir(scale)}/thread_responses.parquet")
    crawls = [r.crawl_id for r in responses.select("crawl_id").distinct().collect()]
    order = crawls[:12] + crawls[:3]  # some are added twice
    random.Random(2).shuffle(order)
    table = live.version_table(f"{scratch_dir}/versions", buckets=3)
    for crawl in [*order, None]:
        table.merge(comment_copies(responses.where(F.col("crawl_id") == crawl if crawl is not None else ~F.col("crawl_id").isin(crawls[:12]))))
    assert_same_rows(current_comments(table.read(spark)), con, live_jobs.LATEST_COMMENT_VERSIONS_SQL)


def message(offset, video, text, created, published):
    value = json.dumps({"videoId": video, "comment": text, "created_at": created.isoformat() if created else None})
    return (None, bytearray(value.encode()), "comments", 0, offset, published, 0)


def test_windows_count_each_timely_message_once(spark, scratch_dir):
    model = sentiment.saved_or_fitted_model(spark, toy_corpus(spark))
    src, checkpoint, table = f"{scratch_dir}/topic", f"{scratch_dir}/ck", live.window_table(f"{scratch_dir}/windows")
    hour, day = dt.timedelta(hours=1), dt.timedelta(days=1)
    batches = [
        [("a", "buono", T0, T0), ("a", "pessimo", T0 + hour / 4, T0 + hour), ("a", "buono", T0 + 900 * day, T0)],  # the last one's time is in the future
        [("a", "ottimo", T0 - hour, T0 - hour), ("a", "brutto", T0, T0 + day), ("a", "brutto", T0, T0 + day + hour / 3600), ("b", "buono", None, T0), (None, "buono", T0, T0), ("a", None, T0, T0)],
        [("a", "buono", T0 + hour / 4.001, T0 + hour)],
    ]
    touched = []
    for n, rows in enumerate(batches):
        land(spark, src, f"m{n}", [message(10 * n + k, *row) for k, row in enumerate(rows)], schemas.TOPIC_ROW)
        for _ in range(2):  # the second run finds nothing new
            stream = spark.readStream.schema(schemas.TOPIC_ROW).parquet(src)
            run_until_done(live.run_windowed_sentiment(stream, model, table, checkpoint, available_now=True))
        touched.append(table._manifest(spark)["parts"])
    got = {(r.videoId, r.window_start): (r.window_end - r.window_start, r.positive_comments, r.negative_comments, r.positive_percentage) for r in live.window_shares(table.read(spark)).collect()}
    quarter = hour / 4
    assert got == {("a", T0): (quarter, 2, 1, 2 / 3 * 100), ("a", T0 + quarter): (quarter, 0, 1, 0.0), ("a", T0 + 900 * day): (quarter, 1, 0, 100.0), ("a", T0 - hour): (quarter, 1, 0, 100.0)}
    future = (T0 + 900 * day).date().isoformat()
    assert len(touched[-1][future]) == 1 < len(touched[-1]["2026-03-01"])
    assert len(touched[-1]["2026-03-01"]) == 3


def test_windows_cover_all_messages_in_time(spark):
    rows = live_jobs.windowed_video_sentiment(spark, sf_dir("sf0.01"))
    counted = live.timely_comments(replay_topic(spark, f"{sf_dir('sf0.01')}/topic_messages.parquet", "comments"), "24 hours")
    want = {(r.videoId, r.start): r["count"] for r in counted.groupBy("videoId", F.window("created_at", "15 minutes")["start"].alias("start")).count().collect()}
    assert {(r.videoId, r.window_start): r.positive_comments + r.negative_comments for r in rows.collect()} == want


class RecordedIndex:
    """Stands in for an HTTP index: keeps what it is sent in files."""

    def __init__(self, folder):
        self.folder = folder
        os.makedirs(folder)

    def create(self, name, mapping):
        with open(f"{self.folder}/created", "a", encoding="utf-8") as f:
            f.write(json.dumps([name, mapping]) + "\n")
        return True

    def send(self, body):
        with open(f"{self.folder}/{os.getpid()}-{random.random()}.bulk", "w", encoding="utf-8") as f:
            f.write(body)

    def documents(self):
        found = {}
        for name in os.listdir(self.folder):
            if name.endswith(".bulk"):
                with open(f"{self.folder}/{name}", encoding="utf-8") as f:
                    lines = f.read().splitlines()
                found |= {json.loads(a)["index"]["_id"]: json.loads(d) for a, d in zip(lines[::2], lines[1::2])}
        return found


@pytest.fixture
def service_folder(spark, scratch_dir):
    toy_corpus(spark).write.parquet(f"{scratch_dir}/in/training_posts.parquet")
    os.makedirs(f"{scratch_dir}/in/ingest_requests.parquet")
    return f"{scratch_dir}/in"


def test_live_service_scores_and_indexes_what_arrives(spark, scratch_dir, service_folder):
    recorded, base = RecordedIndex(f"{scratch_dir}/sent"), f"{scratch_dir}/service"
    index = search.SearchIndex("comments", recorded.create, recorded.send)
    src = f"{service_folder}/ingest_requests.parquet"
    land(spark, src, "r0", [request("POST", "a", "buono"), request("POST", "a", "buono"), request("GET", "a", "no"), request("POST", "a", None)], schemas.REQUEST_EVENT)
    service = live_jobs.live_service(spark, service_folder, base, index=index, table="live_rows", every="200 milliseconds", max_files=1).start()
    try:
        assert service.wait(2, poll=0.5) is False
        land(spark, src, "r1", [request("POST", "b", ""), request("POST", None, "x")], schemas.REQUEST_EVENT)
        for _ in range(120):
            if len(recorded.documents()) == 3:
                break
            service.wait(0.5, poll=0.5)
    finally:
        service.stop()
    assert service.wait() is True
    land(spark, src, "r2", [request("POST", "a", "pessimo")], schemas.REQUEST_EVENT)
    live_jobs.live_service(spark, service_folder, base, index=index, table="live_rows").run_to_end()
    spark.catalog.refreshTable("live_rows")
    rows = spark.table("live_rows").collect()
    assert Counter((r.videoId, r.comment, r.created_at) for r in rows) == Counter({("a", "buono", "2026-03-01T12:00:00"): 2, ("b", "", "2026-03-01T12:00:00"): 1, ("a", "pessimo", "2026-03-01T12:00:00"): 1})
    documents = recorded.documents()
    assert len(documents) == 4 and sorted(d["comment"] for d in documents.values()) == ["", "buono", "buono", "pessimo"]
    with open(f"{recorded.folder}/created", encoding="utf-8") as f:
        assert json.loads(f.readline()) == ["comments", search.RESULT_MAPPING]
    assert spark.read.parquet(f"{base}/quarantine").count() == 1
    spark.sql("DROP TABLE live_rows")


def test_a_failing_stream_stops_the_service(spark, scratch_dir, service_folder):
    def refuse(body):
        raise OSError("the index is away")

    src = f"{service_folder}/ingest_requests.parquet"
    land(spark, src, "r0", [request("POST", "a", "buono")], schemas.REQUEST_EVENT)
    index = search.SearchIndex("comments", lambda name, mapping: True, refuse)
    service = live_jobs.live_service(spark, service_folder, f"{scratch_dir}/service", index=index).start()
    with pytest.raises(RuntimeError, match="the index is away"):
        service.wait(120)
    assert not any(q.isActive for q in service.queries)
    recorded = RecordedIndex(f"{scratch_dir}/sent")
    index = search.SearchIndex("comments", recorded.create, recorded.send)
    live_jobs.live_service(spark, service_folder, f"{scratch_dir}/service", index=index).run_to_end()
    assert [d["comment"] for d in recorded.documents().values()] == ["buono"]


def test_an_index_is_created_once_over_http(monkeypatch):
    import io
    import urllib.error

    calls = []

    def opened(req, timeout):
        calls.append((req.get_method(), req.full_url))
        if len(calls) > 1:
            raise urllib.error.HTTPError(req.full_url, 400, "exists", {}, None)
        return io.BytesIO(b'{"acknowledged": true}')

    monkeypatch.setattr(search.urllib.request, "urlopen", opened)
    index = search.http_index("http://search.example:9200/", "comments")
    assert [index.create(index.name, search.RESULT_MAPPING) for _ in range(2)] == [True, False]
    assert calls == [("PUT", "http://search.example:9200/comments")] * 2


def test_the_service_keeps_every_request_to_the_end(spark):
    rows = live_jobs.serve_live_sentiment(spark, sf_dir("sf0.01"))
    want = rows_of_duck(duck(sf_dir("sf0.01")), """SELECT strftime(received_at, '%Y-%m-%dT%H:%M:%S'), videoId, videoTitle, comment FROM ingest_requests
        WHERE http.method = 'POST' AND videoId IS NOT NULL AND comment IS NOT NULL""")
    assert rows_of_spark(rows.select("created_at", "videoId", "videoTitle", "comment")) == want
