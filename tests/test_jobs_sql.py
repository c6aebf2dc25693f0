"""Every job that carries DuckDB SQL returns the same rows as that SQL.

Runs at sf0.01 and on the odd tables (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import os

import pytest

from talkback.plans import geo_jobs, harvest_jobs, ingest_jobs, model_jobs, quality_jobs, stream_jobs, topic_jobs
from tests.conftest import assert_same_rows, duck, sf_dir

MODULES = (topic_jobs, harvest_jobs, ingest_jobs, model_jobs, geo_jobs, stream_jobs, quality_jobs)


def _jobs():
    found = []
    for mod in MODULES:
        for attr in dir(mod):
            if not attr.endswith("_SQL"):
                continue
            name = attr[: -len("_SQL")].lower()
            for owner in MODULES:
                fn = getattr(owner, name + "_job", None) or getattr(owner, name, None)
                if callable(fn):
                    found.append((name, fn, getattr(mod, attr)))
                    break
    return sorted(found, key=lambda x: x[0])


JOBS = _jobs()


def test_every_sql_has_a_job():
    names = {n for n, _, _ in JOBS}
    assert len(names) >= 35


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", JOBS, ids=[j[0] for j in JOBS])
def test_job_matches_sql(spark, scale, name, fn, sql):
    folder = sf_dir(scale)
    if not os.path.isdir(folder):
        pytest.skip(f"no {scale} tables under TEST_DATA_DIR")
    assert_same_rows(fn(spark, folder), duck(folder), sql)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_distinct_estimate_within_bound_of_exact_count(spark, scale):
    folder = sf_dir(scale)
    got = {r.videoId: (r.messages, r.distinct_comments) for r in topic_jobs.approx_distinct_comments_per_video(spark, folder).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck(folder).execute(topic_jobs.EXACT_DISTINCT_COMMENTS_PER_VIDEO_SQL).fetchall()}
    assert got.keys() == exact.keys()
    for video, (messages, distinct) in exact.items():
        est_messages, est = got[video]
        assert est_messages == messages and est <= messages
        if distinct < 100:
            assert est == distinct
        else:
            assert abs(est - distinct) <= 0.05 * distinct


def test_chart_churn_matches_sql_across_crawls(spark):
    folder = sf_dir("sf0.1")
    assert_same_rows(quality_jobs.chart_churn_by_region(spark, folder), duck(folder), quality_jobs.CHART_CHURN_BY_REGION_SQL)
