"""Cross-validation, tuning, keywords and the trending report against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import re
import zlib
from collections import Counter

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from talkback import schemas
from talkback.operators import keywords, trending, validation
from talkback.operators import model as sentiment
from talkback.plans import live_jobs, topic_jobs
from talkback.plans.inputs import decoded_comments, training_posts
from tests.conftest import duck, sf_dir


def test_each_fold_equals_a_plain_fit_on_the_others(spark):
    posts = training_posts(spark, sf_dir("sf0.001"))
    rows = sentiment.training_rows(posts).collect()
    got = {r.fold: r for r in validation.cross_validate(posts, 3).collect()}
    folds = Counter(zlib.crc32(r.id.encode()) % 3 for r in rows)
    assert {f: r.test_rows for f, r in got.items()} == folds
    for fold, r in got.items():
        own = F.crc32(F.col("id").cast("binary")) % 3 == fold
        model = sentiment.fit_sentiment_model(posts.where(~own))
        counts = Counter((int(x.prediction), x.positive) for x in sentiment.score(model, sentiment.training_rows(posts).where(own)).collect())
        assert (r.true_positives, r.false_positives, r.true_negatives, r.false_negatives) == tuple(counts[k] for k in ((1, 1), (1, 0), (0, 0), (0, 1)))
        assert r.training_rows + r.test_rows == len(rows) and r.accuracy == (r.true_positives + r.true_negatives) / r.test_rows


def test_the_best_penalty_is_chosen_and_its_model_kept(spark):
    posts = training_posts(spark, sf_dir("sf0.001"))
    found = validation.penalty_accuracies(posts, [0, 0.1, 100.0], 2)
    plain = validation.cross_validate(posts, 2).agg(F.sum("true_positives") + F.sum("true_negatives"), F.sum("test_rows")).first()
    assert found[0][:2] == (0.0, plain[0] / plain[1])
    assert [c for _, _, c in found].count(True) == 1 and max(found, key=lambda r: (r[1], r[0]))[2]
    assert sentiment.training_fingerprint(posts, reg_param=0.1) != sentiment.training_fingerprint(posts)


def test_a_share_without_cases_is_null(spark):
    # Invented posts, none of them positive.
    rows = [(str(i), 0, 0, 0, 0, 0, 0, 0, f"testo {i % 3}") for i in range(30)]
    for r in validation.cross_validate(spark.createDataFrame(rows, schemas.TRAINING_POST), 2).collect():
        assert (r.accuracy, r.precision, r.recall) == (1.0, None, None)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_keywords_match_a_plain_count(spark, scale):
    stop = {w.lower() for w in StopWordsRemover.loadDefaultStopWords("italian")}
    comments = [(r.videoId, r.comment) for r in decoded_comments(spark, sf_dir(scale)).collect() if r.videoId is not None and r.comment is not None]
    held = Counter((v, w) for v, c in comments for w in set(re.findall(r"[^\W_]+", c.lower())) - stop)
    videos, n = Counter(w for _, w in held), len({v for v, _ in comments})
    want = {}
    for v in {v for v, _ in held}:
        scores = {w: c * math.log((n + 1) / (videos[w] + 1)) for (u, w), c in held.items() if u == v}
        first = sorted(scores, key=lambda w: (-float(f"{scores[w]:.8e}"), w))[:10]
        want |= {(v, k): (w, held[v, w], videos[w]) for k, w in enumerate(first, 1)}
    assert {(r.videoId, r.rank): (r.term, r.comments, r.videos) for r in topic_jobs.video_keywords(spark, sf_dir(scale)).collect()} == want


def test_keywords_ignore_case_and_rank_ties_by_word(spark):
    rows = [("a", "Zeta alfa"), ("a", "ZETA Alfa il"), ("b", "beta"), ("b", None), (None, "gamma"), ("c", "!")]
    got = keywords.video_keywords(spark.createDataFrame(rows, "videoId STRING, comment STRING"), 5).collect()
    assert sorted((r.videoId, r.rank, r.term, r.comments) for r in got) == [("a", 1, "alfa", 2), ("a", 2, "zeta", 2), ("b", 1, "beta", 1)]
    assert {round(r.score, 9) for r in got} == {round(2 * math.log(2), 9), round(math.log(2), 9)}


TRENDING_SQL = """WITH i AS (SELECT response_id, crawl_id, upper(region) AS region, fetched_at, unnest(items) AS item, generate_subscripts(items, 1) AS place FROM chart_responses),
v AS (SELECT *, CASE WHEN regexp_full_match(item.statistics.viewCount, '[0-9]+') THEN TRY_CAST(item.statistics.viewCount AS BIGINT) END AS views FROM i WHERE item.id IS NOT NULL)
SELECT item.id AS id, last(item.snippet.title ORDER BY fetched_at, response_id, place DESC) AS title, count(DISTINCT crawl_id), count(DISTINCT region), min(place),
    first(views ORDER BY fetched_at, response_id, place DESC) FILTER (views IS NOT NULL), last(views ORDER BY fetched_at, response_id, place DESC) FILTER (views IS NOT NULL)
FROM v GROUP BY item.id"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_trending_report(spark, scale):
    con = duck(sf_dir(scale))
    rows = live_jobs.trending_video_report(spark, sf_dir(scale)).collect()
    assert {tuple(r)[:7] for r in rows} == set(con.execute(TRENDING_SQL).fetchall())
    comments = dict(con.execute(f"SELECT videoId, count(*) FROM ({live_jobs.LATEST_COMMENT_VERSIONS_SQL}) WHERE comment IS NOT NULL GROUP BY videoId").fetchall())
    assert {r.videoId: r.comments for r in rows} == {r.videoId: comments.get(r.videoId, 0) for r in rows}
    assert all(r.positive_comments + r.negative_comments == r.comments and (r.positive_percentage is None) == (r.comments == 0) for r in rows)


def test_view_counts_are_digits_that_fit(spark):
    texts = ["007", "12", "9223372036854775808", "1 ", "1\n", "+1", "", "1.0", "٣", None]
    df = spark.createDataFrame([(t,) for t in texts], "t STRING").select(trending.whole_number(F.col("t")))
    assert [r[0] for r in df.collect()] == [7, 12] + [None] * 8


def test_first_and_last_follow_the_composite_order(spark):
    t = dt.datetime(2026, 3, 1)
    item = lambda title, views: (None, None, "v", (None, None, title, None, None), (views, None, None))
    charts = [(2, 1, "it", t, None, None, [item("b", "5"), item("a", "x")], None), (1, 1, "IT", t, None, None, [item("c", "7")], None), (3, 2, "fr", t, None, None, None, None)]
    r = trending.charted_videos(spark.createDataFrame(charts, schemas.CHART_RESPONSE)).first()
    assert (r.videoTitle, r.crawls, r.regions, r.best_rank, r.first_views, r.last_views) == ("b", 1, 1, 1, 7, 5)
