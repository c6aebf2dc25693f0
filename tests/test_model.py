"""The sentiment model: training rows, fit, save and load, scoring laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from talkback import schemas
from talkback.operators import model as sentiment


def _posts(spark, rows):
    """rows: (id, positive, comment); the other flags are 0."""
    return spark.createDataFrame([(i, 0, p, 0, 0, 0, 0, 0, c) for i, p, c in rows], schemas.TRAINING_POST)


def toy_corpus(spark):
    # Invented, clearly separable posts: praise words are positive, blame words negative.
    good = ["buono ottimo", "ottimo davvero", "bello buono", "buono bello ottimo", "che bello"]
    bad = ["pessimo brutto", "brutto davvero", "orribile pessimo", "pessimo orribile brutto", "che brutto"]
    rows = [(f"g{i}-{j}", 1, t) for j in range(4) for i, t in enumerate(good)]
    rows += [(f"b{i}-{j}", 0, t) for j in range(4) for i, t in enumerate(bad)]
    rows += [("x1", None, "senza etichetta"), ("x2", 2, "etichetta strana"), ("x3", 1, None)]
    return _posts(spark, rows)


@pytest.fixture(scope="module")
def toy_model(spark):
    return sentiment.saved_or_fitted_model(spark, toy_corpus(spark))


def test_training_rows_and_rejects(spark):
    posts = toy_corpus(spark)
    assert sentiment.training_rows(posts).count() == 40
    got = {r.id: r.reason for r in sentiment.rejected_training_rows(posts).collect()}
    assert got == {"x1": "bad_label", "x2": "bad_label", "x3": "no_text"}


def test_label_balance(spark):
    posts = toy_corpus(spark)
    got = {(r.positive, r.negative): (r.rows, r.posts, r.with_text, r.usable) for r in sentiment.label_balance(posts).collect()}
    assert got[(1, 0)] == (21, 21, 20, True)
    assert got[(None, 0)] == (1, 1, 1, False)
    assert got[(2, 0)] == (1, 1, 1, False)


def test_separable_corpus_is_learnt_and_generalises(spark, toy_model):
    acc = sentiment.accuracy(toy_model, sentiment.training_rows(toy_corpus(spark))).first()
    assert (acc.rows, acc.correct, acc.accuracy) == (40, 40, 1.0)
    held_out = _posts(spark, [("h1", 1, "ottimo e buono"), ("h2", 0, "brutto e pessimo")])
    assert sentiment.accuracy(toy_model, held_out).first().accuracy == 1.0


def test_saved_model_is_reused(spark, toy_model):
    again = sentiment.saved_or_fitted_model(spark, toy_corpus(spark))
    df = spark.createDataFrame([("buono",), ("pessimo",), ("",), ("mai visto",)], "comment STRING")
    a = [r.prediction for r in sentiment.score(toy_model, df).collect()]
    b = [r.prediction for r in sentiment.score(again, df).collect()]
    assert a == b


def test_scoring_laws(spark, toy_model):
    df = spark.createDataFrame([(1, "buono"), (2, "buono"), (3, ""), (4, "pessimo ottimo"), (5, "pessimo")], "k INT, comment STRING")
    rows = sentiment.score(toy_model, df, probability=True).collect()
    assert {r.k: r.prediction for r in rows}[1] == {r.k: r.prediction for r in rows}[2]
    for r in rows:
        assert r.prediction == (1.0 if r.probability > 0.5 else 0.0)
    assert set(sentiment.score(toy_model, df).columns) == {"k", "comment", "prediction"}


def test_one_word_texts_fit_label_means(spark):
    # Each word's fitted probability approaches the share of its rows labelled positive.
    rows = [(f"a{i}", 1 if i < 8 else 0, "alfa") for i in range(10)] + [(f"b{i}", 1 if i < 3 else 0, "beta") for i in range(10)]
    model = sentiment.fit_sentiment_model(_posts(spark, rows))
    df = spark.createDataFrame([("alfa",), ("beta",)], "comment STRING")
    got = {r.comment: r.probability for r in sentiment.score(model, df, probability=True).collect()}
    assert got["alfa"] == pytest.approx(0.8, abs=1e-3)
    assert got["beta"] == pytest.approx(0.3, abs=1e-3)


def test_hourly_sentiment_sums_to_backfill_counts(spark):
    from talkback.plans.model_jobs import backfill_video_sentiment
    from talkback.plans.quality_jobs import hourly_video_sentiment
    from tests.conftest import sf_dir

    folder = sf_dir("sf0.001")
    hourly = hourly_video_sentiment(spark, folder).groupBy("videoId").agg(
        F.sum("positive_comments").alias("p"), F.sum("negative_comments").alias("n")
    )
    backfill = backfill_video_sentiment(spark, folder).select("videoId", "positive_comments", "negative_comments").distinct()
    got = {r.videoId: (r.p, r.n) for r in hourly.collect()}
    want = {r.videoId: (r.positive_comments, r.negative_comments) for r in backfill.collect()}
    assert got == want
