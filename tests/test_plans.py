"""Physical-plan checks: pushdown, pruning, one parse per message, no per-video windows."""

from __future__ import annotations

from talkback.operators import aggregates
from talkback.plans import harvest_jobs, topic_jobs
from tests.conftest import sf_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_columns_reach_the_scan(spark):
    plan = _plan(topic_jobs.comment_term_counts(spark, sf_dir("sf0.01")))
    assert "EqualTo(topic,comments)" in plan
    assert "ReadSchema: struct<value:binary,topic:string>" in plan


def test_each_message_is_parsed_once(spark):
    df = topic_jobs.video_sentiment_counts(spark, sf_dir("sf0.01"))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1


def test_thread_flattening_reads_only_needed_fields(spark):
    plan = _plan(harvest_jobs.flatten_comment_threads(spark, sf_dir("sf0.01")))
    assert "textOriginal" not in plan and "authorDisplayName" not in plan
    assert "textDisplay" in plan


def test_per_video_figures_use_aggregate_and_join_not_window(spark):
    # One video holds a third of the rows; figures come from a pre-aggregated join.
    rows = [("hot", float(i % 2)) for i in range(300)] + [(f"v{i}", 1.0) for i in range(600)]
    scored = spark.createDataFrame(rows, "videoId STRING, prediction DOUBLE")
    joined = aggregates.attach_video_counts(scored)
    plan = _plan(joined)
    assert "Window" not in plan
    hot = joined.where("videoId = 'hot'").select("positive_comments", "negative_comments").distinct().collect()
    assert [(r.positive_comments, r.negative_comments) for r in hot] == [(150, 150)]
