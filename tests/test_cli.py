"""The command-line runner."""

from __future__ import annotations

import os

from talkback.__main__ import jobs, main
from tests.conftest import sf_dir


def test_every_plan_job_is_listed():
    names = set(jobs())
    assert {"flatten_chart_items", "keep_post_requests", "backfill_video_sentiment", "score_comment_stream", "enrich_geo_messages"} <= names
    assert len(names) >= 59


def test_runs_a_job_to_a_new_folder(spark, scratch_dir):
    out = os.path.join(scratch_dir, "out")
    assert main(["crawl_fetch_summary", sf_dir("sf0.01"), "--out", out]) == 0
    assert spark.read.parquet(out).count() >= 1
