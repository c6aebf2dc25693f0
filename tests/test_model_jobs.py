"""Laws that the model-based jobs must keep on the real tables (no SQL can state their values)."""

from __future__ import annotations

import json
from collections import Counter

import pytest

from talkback.plans import dashboard_jobs, model_jobs, stream_jobs, topic_jobs
from tests.conftest import duck, sf_dir

FOLDER = sf_dir("sf0.01")


@pytest.fixture(scope="module")
def scored(spark):
    return {(r.partition, r.offset): r for r in model_jobs.score_comments_table(spark, FOLDER).collect()}


@pytest.fixture(scope="module")
def backfill(spark):
    return model_jobs.backfill_video_sentiment(spark, FOLDER).collect()


def test_scoring_laws_on_real_comments(scored):
    by_text: dict[str, set] = {}
    for r in scored.values():
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)
        by_text.setdefault(r.comment, set()).add(r.prediction)
    assert all(len(p) == 1 for p in by_text.values())


def test_backfill_counts_are_those_of_scored_rows(scored, backfill):
    want = Counter()
    for r in scored.values():
        if r.videoId is not None:
            want[(r.videoId, r.prediction)] += 1
    assert len(backfill) == sum(want.values())
    for r in backfill:
        assert (r.positive_comments, r.negative_comments) == (want[(r.videoId, 1.0)], want[(r.videoId, 0.0)])
        assert r.positive_percentage + r.negative_percentage == pytest.approx(100.0)
        assert r.prediction == scored[(r.partition, r.offset)].prediction


def test_running_counts_equal_backfill(spark, backfill):
    running = {r.videoId: (r.positive_comments, r.negative_comments) for r in stream_jobs.running_video_sentiment(spark, FOLDER).collect()}
    assert running == {r.videoId: (r.positive_comments, r.negative_comments) for r in backfill}


def test_stream_with_one_batch_equals_backfill(spark, backfill):
    stream = {(r.partition, r.offset): r for r in stream_jobs.score_comment_stream(spark, FOLDER).collect()}
    assert stream.keys() == {(r.partition, r.offset) for r in backfill}
    for r in backfill:
        s = stream[(r.partition, r.offset)]
        assert (s.prediction, s.positive_comments, s.negative_comments, s.created_at) == (
            r.prediction, r.positive_comments, r.negative_comments, r.created_at,
        )


def test_index_documents_mirror_backfill_rows(spark, backfill):
    docs = {r.doc_id: json.loads(r.document) for r in model_jobs.index_result_documents(spark, FOLDER).collect()}
    again = model_jobs.index_result_documents(spark, FOLDER).count()
    assert again == len(docs) == len(backfill)
    for r in backfill:
        d = docs[f"comments-{r.partition}-{r.offset}"]
        assert d["videoId"] == r.videoId and d["prediction"] == r.prediction and d["positive_comments"] == r.positive_comments
        assert ("comment" in d) == (r.comment is not None)


def test_recent_shares_cover_recent_messages(spark):
    recent = topic_jobs.recent_comments(spark, FOLDER).collect()
    want = Counter(r.videoId for r in recent if r.videoId is not None and r.comment is not None)
    got = {r.videoId: r.positive_comments + r.negative_comments for r in model_jobs.recent_video_sentiment(spark, FOLDER).collect()}
    assert got == dict(want)


def test_harvested_scores_group_by_crawl_and_video(spark):
    rows = model_jobs.score_harvested_comments(spark, FOLDER).collect()
    want = Counter((r.crawl_id, r.videoId, r.prediction) for r in rows)
    for r in rows:
        assert (r.positive_comments, r.negative_comments) == (want[(r.crawl_id, r.videoId, 1.0)], want[(r.crawl_id, r.videoId, 0.0)])
    by_region = model_jobs.video_sentiment_by_region(spark, FOLDER).collect()
    assert all(r.positive_comments + r.negative_comments > 0 for r in by_region)


def test_accuracy_is_measured_on_training_rows(spark):
    acc = model_jobs.model_accuracy(spark, FOLDER).first()
    n = duck(FOLDER).execute("SELECT COUNT(*) FROM training_posts WHERE comment IS NOT NULL AND positive IN (0, 1)").fetchall()[0][0]
    assert acc.rows == n and 0.0 <= acc.accuracy <= 1.0 and acc.correct == round(acc.accuracy * n)


def test_dashboard_total_is_sum_of_videos(spark):
    panels = dashboard_jobs.dashboard_panels(spark, FOLDER).collect()
    total = [r for r in panels if r.panel == "total"][0]
    videos = [r for r in panels if r.panel == "video"]
    minutes = [r for r in panels if r.panel == "minute"]
    assert total.comments == sum(r.comments for r in videos) == sum(r.comments for r in minutes)
    assert total.positive_comments == sum(r.positive_comments for r in videos)
    assert len([r for r in panels if r.panel == "term"]) <= 20


def test_crawl_trend_changes_follow_previous_crawl(spark):
    from talkback.plans.quality_jobs import video_sentiment_by_crawl_trend

    rows = video_sentiment_by_crawl_trend(spark, FOLDER).collect()
    by_key = {(r.videoId, r.crawl_id): r for r in rows}
    for r in rows:
        if r.previous_crawl_id is None:
            assert r.positive_percentage_change is None
        else:
            prev = by_key[(r.videoId, r.previous_crawl_id)]
            assert r.positive_percentage_change == pytest.approx(r.positive_percentage - prev.positive_percentage)
    totals = Counter()
    for r in rows:
        totals[r.videoId] += r.positive_comments + r.negative_comments
    by_region = Counter()
    for r in model_jobs.video_sentiment_by_region(spark, FOLDER).collect():
        by_region[r.videoId] += r.positive_comments + r.negative_comments
    assert totals == by_region
