"""Streaming jobs: per-batch figures, restarts, retries and round trips."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from talkback import schemas
from talkback.plans.model_jobs import result_documents
from talkback.sinks.search import folder_index_read, folder_index_upsert
from talkback.sinks.tables import read_result_table
from talkback.sources.files import read_table_stream
from talkback.sources.topic import read_topic, replay_topic
from talkback.streaming import jobs
from talkback.streaming.runner import run_until_done
from tests.test_model import toy_corpus

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)


def _topic_file(spark, folder, name, start, payloads, topic="comments"):
    rows = []
    for i, p in enumerate(payloads):
        value = None if p is None else bytearray((p if isinstance(p, str) else json.dumps(p)).encode("utf-8"))
        rows.append((None, value, topic, 0, start + i, T0, 0))
    spark.createDataFrame(rows, schemas.TOPIC_ROW).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "landing", name))
    # Streams take whole files; move the single part file to the topic folder under a stable name.
    part = [f for f in os.listdir(os.path.join(folder, "landing", name)) if f.endswith(".parquet")][0]
    os.makedirs(os.path.join(folder, "topic"), exist_ok=True)
    os.replace(os.path.join(folder, "landing", name, part), os.path.join(folder, "topic", f"{name}.parquet"))


def _comment(video, text, t="2026-03-01T12:00:00.250Z"):
    d = {"videoTitle": f"Video {video}", "comment": text, "created_at": t}
    if video is not None:
        d["videoId"] = video
    return d


@pytest.fixture(scope="module")
def model(spark):
    from talkback.operators import model as sentiment

    return sentiment.saved_or_fitted_model(spark, toy_corpus(spark))


def test_sentiment_stream_counts_restart_with_each_batch(spark, scratch_dir, model):
    _topic_file(spark, scratch_dir, "b0", 0, [_comment("a", "buono"), _comment("a", "pessimo"), _comment("a", "ottimo"), _comment(None, "buono"),
                                              _comment("a", None), "not json"])
    messages = read_topic(spark, os.path.join(scratch_dir, "topic"), "comments", max_files_per_trigger=1)
    results, quarantine, ck = (os.path.join(scratch_dir, d) for d in ("results", "quarantine", "ck"))
    run_until_done(jobs.run_sentiment_stream(messages, model, results, quarantine, ck, available_now=True))
    _topic_file(spark, scratch_dir, "b1", 6, [_comment("a", "brutto"), _comment("b", "bello")])
    messages = read_topic(spark, os.path.join(scratch_dir, "topic"), "comments", max_files_per_trigger=1)
    run_until_done(jobs.run_sentiment_stream(messages, model, results, quarantine, ck, available_now=True))

    rows = read_result_table(spark, results, schemas.RESULT_ROW).collect()
    by = {(r.batch_id, r.offset): r for r in rows}
    assert len(rows) == 5
    a0 = by[(0, 0)]
    assert (a0.positive_comments, a0.negative_comments, a0.created_at) == (2, 1, "2026-03-01T12:00:00")
    assert a0.positive_percentage == 2 / 3 * 100
    a1, b1 = by[(1, 6)], by[(1, 7)]
    assert (a1.positive_comments, a1.negative_comments, a1.positive_percentage, a1.negative_percentage) == (0, 1, 0.0, 100.0)
    assert (b1.positive_comments, b1.negative_comments) == (1, 0)
    held = spark.read.parquet(quarantine).collect()
    assert sorted(r.offset for r in held) == [4, 5]

    # A restart on the same checkpoint reads nothing new and writes nothing.
    messages = read_topic(spark, os.path.join(scratch_dir, "topic"), "comments", max_files_per_trigger=1)
    run_until_done(jobs.run_sentiment_stream(messages, model, results, quarantine, ck, available_now=True))
    assert read_result_table(spark, results, schemas.RESULT_ROW).count() == 5

    # Retrying a batch replaces its partition instead of appending.
    batch1 = jobs.decoded_messages(replay_topic(spark, os.path.join(scratch_dir, "topic"), "comments").where(F.col("offset") >= 6))
    jobs.score_batch(batch1, model, 1, results, quarantine)
    assert read_result_table(spark, results, schemas.RESULT_ROW).count() == 5

    # An empty batch writes nothing.
    jobs.score_batch(batch1.limit(0), model, 2, results, quarantine)
    assert read_result_table(spark, results, schemas.RESULT_ROW).where("batch_id = 2").count() == 0


def test_running_sentiment_equals_all_time_counts(spark, scratch_dir, model):
    _topic_file(spark, scratch_dir, "b0", 0, [_comment("a", "buono"), _comment("a", "pessimo"), _comment("b", "buono"), _comment("a", None)])
    state, ck = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "ck")
    run_until_done(jobs.run_running_sentiment(read_topic(spark, os.path.join(scratch_dir, "topic"), "comments", max_files_per_trigger=1), model, state, ck, True))
    _topic_file(spark, scratch_dir, "b1", 4, [_comment("a", "ottimo"), _comment("a", "ottimo")])
    run_until_done(jobs.run_running_sentiment(read_topic(spark, os.path.join(scratch_dir, "topic"), "comments", max_files_per_trigger=1), model, state, ck, True))
    got = {r.videoId: (r.positive_comments, r.negative_comments, r.positive_percentage) for r in jobs.read_state(spark, state).collect()}
    assert got == {"a": (3, 1, 75.0), "b": (1, 0, 100.0)}
    # Restart: nothing is counted twice.
    run_until_done(jobs.run_running_sentiment(read_topic(spark, os.path.join(scratch_dir, "topic"), "comments", max_files_per_trigger=1), model, state, ck, True))
    assert {r.videoId: r.positive_comments for r in jobs.read_state(spark, state).collect()} == {"a": 3, "b": 1}


def _request_file(spark, folder, name, rows):
    data = [(T0 + dt.timedelta(seconds=i), "1", (m, "HTTP/1.1", None), None, None, None, None, v, "t", "2025-01-01T00:00:00Z", c, None, None)
            for i, (m, v, c) in enumerate(rows)]
    df = spark.createDataFrame(data, schemas.REQUEST_EVENT).coalesce(1)
    df.write.mode("overwrite").parquet(os.path.join(folder, "landing", name))
    part = [f for f in os.listdir(os.path.join(folder, "landing", name)) if f.endswith(".parquet")][0]
    os.makedirs(os.path.join(folder, "requests"), exist_ok=True)
    os.replace(os.path.join(folder, "landing", name, part), os.path.join(folder, "requests", f"{name}.parquet"))


def test_ingest_stream_publishes_each_post_once(spark, scratch_dir):
    _request_file(spark, scratch_dir, "r0", [("POST", "a", "uno"), ("GET", "b", "due"), ("post", "c", "tre"), ("POST", None, None)])

    def stream():
        return spark.readStream.schema(schemas.REQUEST_EVENT).parquet(os.path.join(scratch_dir, "requests"))

    target, ck = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "ck")
    run_until_done(jobs.run_ingest_stream(stream(), target, ck, available_now=True))
    _request_file(spark, scratch_dir, "r1", [("POST", "d", "quattro")])
    run_until_done(jobs.run_ingest_stream(stream(), target, ck, available_now=True))
    run_until_done(jobs.run_ingest_stream(stream(), target, ck, available_now=True))
    values = [json.loads(r.value.decode("utf-8")) for r in replay_topic(spark, target, "comments").collect()]
    assert sorted(v.get("videoId", "-") for v in values) == ["-", "a", "d"]
    first = next(v for v in values if v.get("videoId") == "a")
    assert first == {"created_at": "2026-03-01T12:00:00.000Z", "videoId": "a", "videoTitle": "t", "comment": "uno"}
    keys = replay_topic(spark, target, "comments").select("partition", "offset").distinct().count()
    assert keys == 3


def test_connect_source_and_sink_round_trip(spark, scratch_dir):
    lines = [("/var/log/a.log", 1, "first line"), ("/var/log/a.log", 2, ""), ("/var/log/a.log", 3, 'quote " and \\ slash')]
    src = os.path.join(scratch_dir, "lines")
    spark.createDataFrame(lines, schemas.ACCESS_LOG_LINE).coalesce(1).write.parquet(src)
    topic, ck1 = os.path.join(scratch_dir, "topic"), os.path.join(scratch_dir, "ck1")
    stream = spark.readStream.schema(schemas.ACCESS_LOG_LINE).parquet(src)
    run_until_done(jobs.run_connect_source(stream, topic, ck1, available_now=True))
    out, ck2 = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck2")
    run_until_done(jobs.run_connect_sink(read_topic(spark, topic, "connect-test"), out, ck2, available_now=True))
    run_until_done(jobs.run_connect_sink(read_topic(spark, topic, "connect-test"), out, ck2, available_now=True))
    got = sorted(r.value for r in spark.read.text(out).collect())
    assert got == sorted(m for _, _, m in lines)
    envelope = json.loads(replay_topic(spark, topic, "connect-test").first().value.decode("utf-8"))
    assert envelope["schema"] == {"type": "string", "optional": False}


def test_envelope_payload_rules(spark):
    # Made-up message values: good envelope, non-string payload, missing payload, not an object, not JSON, null.
    values = ['{"schema": {"type": "string", "optional": false}, "payload": "ok"}', '{"payload": 5}', '{"x": 1}', '["payload"]', "nope", None]
    rows = [(0, i, None if v is None else bytearray(v.encode())) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "partition INT, offset BIGINT, value BINARY")
    assert [(r.offset, r.line) for r in jobs.envelope_lines(df).collect()] == [(0, "ok")]


def test_geo_enrichment_stream_matches_batch(spark, scratch_dir):
    events = [(1, T0, "Bello bello!", "10.0.0.5"), (2, T0, None, "999.1.1.1"), (3, T0, "brutto", "10.0.1.0"), (4, T0, "", None)]
    src = os.path.join(scratch_dir, "geo_events.parquet")
    spark.createDataFrame(events, schemas.GEO_EVENT).coalesce(1).write.parquet(src)
    lexicon = spark.createDataFrame([("bello", 2.0), ("brutto", -1.0)], schemas.LEXICON)
    ranges = spark.createDataFrame([(167772160, 167772415, "IT", "Roma")], schemas.IP_RANGE)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    stream = read_table_stream(spark, scratch_dir, "geo_events", schemas.GEO_EVENT)
    run_until_done(jobs.run_geo_enrichment(stream, lexicon, ranges, out, ck, available_now=True))
    run_until_done(jobs.run_geo_enrichment(read_table_stream(spark, scratch_dir, "geo_events", schemas.GEO_EVENT), lexicon, ranges, out, ck, True))
    got = {r.event_id: (r.score, r.sentiment, r.country) for r in spark.read.schema("event_id BIGINT, score DOUBLE, sentiment STRING, country STRING").json(out).collect()}
    assert got == {1: (4.0, "positive", "IT"), 2: (0.0, "neutral", None), 3: (-1.0, "negative", None), 4: (0.0, "neutral", None)}
    batch = {r.event_id: (r.score, r.sentiment, r.country) for r in jobs.enrich_geo(spark.read.parquet(src), lexicon, ranges).collect()}
    assert batch == got


def test_folder_index_upserts_by_id(spark, scratch_dir):
    rows = spark.createDataFrame(
        [(0, 1, "a", "2026-03-01T12:00:00", "t", "c", 1.0, 1, 0, 100.0, 0.0)],
        "partition INT, offset BIGINT, videoId STRING, created_at STRING, videoTitle STRING, comment STRING, prediction DOUBLE, "
        "positive_comments BIGINT, negative_comments BIGINT, positive_percentage DOUBLE, negative_percentage DOUBLE",
    )
    docs = result_documents(rows)
    path = os.path.join(scratch_dir, "index")
    folder_index_upsert(spark, docs, path)
    folder_index_upsert(spark, docs, path)
    stored = folder_index_read(spark, path).collect()
    assert [r.doc_id for r in stored] == ["comments-0-1"]
    assert json.loads(stored[0].document)["created_at"] == "2026-03-01T12:00:00"


def test_line_stream_reads_finished_files(spark, scratch_dir):
    logs = os.path.join(scratch_dir, "logs")
    os.makedirs(logs)
    with open(os.path.join(logs, "access.log.1"), "w", encoding="utf-8") as f:
        f.write('10.0.0.1 - - "GET / HTTP/1.1" 200\n\n  padded line  \n')
    from talkback.sources.files import read_line_stream

    out = os.path.join(scratch_dir, "out")
    q = read_line_stream(spark, logs, "nginx").writeStream.format("json").option("path", out).option(
        "checkpointLocation", os.path.join(scratch_dir, "ck")
    ).trigger(availableNow=True).start()
    run_until_done(q)
    rows = spark.read.schema("message STRING, path STRING, type STRING").json(out).collect()
    assert sorted(r.message for r in rows) == sorted(['10.0.0.1 - - "GET / HTTP/1.1" 200', "", "  padded line  "])
    assert {r.type for r in rows} == {"nginx"}


class FileTransport:
    """Stands in for the index's bulk endpoint: each bulk body becomes one file."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, body):
        import uuid

        with open(os.path.join(self.folder, uuid.uuid4().hex), "w", encoding="utf-8") as f:
            f.write(body)


def test_bulk_upsert_sends_one_action_per_document(spark, scratch_dir):
    from talkback.sinks.search import bulk_upsert

    docs = spark.createDataFrame([(f"comments-0-{i}", json.dumps({"n": i})) for i in range(25)], "doc_id STRING, document STRING").repartition(3)
    sent = os.path.join(scratch_dir, "sent")
    os.makedirs(sent)
    bulk_upsert(docs, "videos", FileTransport(sent), batch_size=4)
    lines = []
    for name in os.listdir(sent):
        with open(os.path.join(sent, name), encoding="utf-8") as f:
            body = f.read()
        assert body.endswith("\n") and body.count("\n") <= 8
        lines += body.splitlines()
    actions = [json.loads(x) for x in lines[0::2]]
    assert sorted(a["index"]["_id"] for a in actions) == sorted(f"comments-0-{i}" for i in range(25))
    assert {a["index"]["_index"] for a in actions} == {"videos"}


def test_two_topics_share_a_folder(spark, scratch_dir):
    lines = [("/var/log/a.log", i, f"line {i}") for i in range(1, 6)]
    src = os.path.join(scratch_dir, "lines")
    spark.createDataFrame(lines, schemas.ACCESS_LOG_LINE).coalesce(1).write.parquet(src)
    topic = os.path.join(scratch_dir, "topic")
    stream = spark.readStream.schema(schemas.ACCESS_LOG_LINE).parquet(src)
    run_until_done(jobs.run_log_shipping(stream, topic, os.path.join(scratch_dir, "ck1"), available_now=True))
    stream = spark.readStream.schema(schemas.ACCESS_LOG_LINE).parquet(src)
    run_until_done(jobs.run_connect_source(stream, topic, os.path.join(scratch_dir, "ck2"), available_now=True))
    assert replay_topic(spark, topic, "access_log").count() == 5
    assert replay_topic(spark, topic, "connect-test").count() == 5
    shipped = json.loads(replay_topic(spark, topic, "access_log").orderBy("offset").first().value.decode("utf-8"))
    assert shipped == {"message": "line 1", "type": "nginx", "path": "/var/log/a.log"}


def test_geo_enrichment_takes_large_lexicons_and_overlapping_ranges(spark, scratch_dir):
    events = [(1, T0, "bello t7 T7", "10.0.0.5"), (2, T0, "none", "10.0.9.9"), (3, T0, "t1", "10.0.0.05")]
    src = os.path.join(scratch_dir, "geo_events.parquet")
    spark.createDataFrame(events, schemas.GEO_EVENT).write.parquet(src)
    lexicon = spark.createDataFrame([("bello", 0.1)] + [(f"t{k}", 0.1) for k in range(1100)], schemas.LEXICON)
    ranges = spark.createDataFrame([(167772160, 167837695, "IT", "Roma"), (167772160 + 4, 167772415, "FR", None)], schemas.IP_RANGE)
    out, ck = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "ck")
    for _ in range(2):
        stream = read_table_stream(spark, scratch_dir, "geo_events", schemas.GEO_EVENT)
        run_until_done(jobs.run_geo_enrichment(stream, lexicon, ranges, out, ck, available_now=True))
    rows = spark.read.schema("event_id BIGINT, score DOUBLE, country STRING, city STRING").json(out).collect()
    assert sorted((r.event_id, r.score, r.country, r.city) for r in rows) == [(1, 0.3, "FR", None), (2, 0.0, "IT", "Roma"), (3, 0.1, None, None)]


def test_state_table_grows_by_changed_videos_only(spark, scratch_dir):
    state = os.path.join(scratch_dir, "state")
    schema = "videoId STRING, positive_comments BIGINT, negative_comments BIGINT"
    jobs.merge_state(spark.createDataFrame([("a", 1, 0), ("b", 1, 1)], schema), 0, state)
    for _ in range(2):  # a retry changes nothing
        jobs.merge_state(spark.createDataFrame([("a", 2, 2)], schema), 1, state)
    assert spark.read.parquet(f"{state}/parts").where("batch_id = 1").count() == 1
    assert {r.videoId: r.positive_percentage for r in jobs.read_state(spark, state).collect()} == {"a": 50.0, "b": 50.0}
