"""The TF-IDF and logistic-regression sentiment model.

Stages: ``Tokenizer`` -> Italian ``StopWordsRemover`` -> ``HashingTF``
(65,536 buckets, raw counts) -> ``IDF(minDocFreq=5)`` ->
``LogisticRegression`` with Spark's defaults (no regularisation, at most
100 iterations, tolerance 1e-6, intercept, standardisation, threshold 0.5).
The label is ``positive``; "negative" means "not positive".

Training rows are those with text and a 0 or 1 label; the rest are set
aside with a reason.  A fitted model is saved under the shared folder,
keyed by a fingerprint of its training rows and parameters, and loaded by
every scoring job.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback.operators.features import MIN_DOC_FREQ, NUM_FEATURES, hashing_tf, stop_word_remover, stop_words, tokenizer
from talkback.session import read_marker, state_root, write_marker

LABEL = "positive"
TEXT = "comment"
MODEL_COLUMNS = ("words", "filtered_words", "tf", "features", "rawPrediction", "probability", "prediction")


def _usable_label(label: str) -> F.Column:
    return F.col(label).isin(0, 1)


def training_rows(posts: DataFrame, label: str = LABEL, text: str = TEXT) -> DataFrame:
    """Rows with non-null text and a label of 0 or 1; repeats count each time."""
    return posts.where(F.col(text).isNotNull() & F.coalesce(_usable_label(label), F.lit(False)))


def rejected_training_rows(posts: DataFrame, label: str = LABEL, text: str = TEXT) -> DataFrame:
    """``(id, positive, comment, reason)`` for rows that cannot be trained on.

    ``no_text`` when the text is null, else ``bad_label`` (null or not 0/1).
    Empty or blank text is valid.
    """
    bad = posts.where(F.col(text).isNull() | ~F.coalesce(_usable_label(label), F.lit(False)))
    reason = F.when(F.col(text).isNull(), F.lit("no_text")).otherwise(F.lit("bad_label"))
    return bad.select("id", label, text, reason.alias("reason"))


def label_balance(posts: DataFrame, label: str = LABEL, other: str = "negative", text: str = TEXT) -> DataFrame:
    """Per (positive, negative) pair: rows, distinct ids, rows with text, usability."""
    agg = posts.groupBy(label, other).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("id").alias("posts"),
        F.count_if(F.col(text).isNotNull()).alias("with_text"),
    )
    return agg.withColumn("usable", F.coalesce(_usable_label(label), F.lit(False)))


def sentiment_pipeline(
    text: str = TEXT,
    label: str = LABEL,
    num_features: int = NUM_FEATURES,
    min_doc_freq: int = MIN_DOC_FREQ,
    stop: list[str] | None = None,
    reg_param: float = 0.0,
) -> Pipeline:
    """The five stages, unfitted; ``reg_param`` penalises large coefficients."""
    return Pipeline(
        stages=[
            tokenizer(text, "words"),
            stop_word_remover("words", "filtered_words", stop),
            hashing_tf("filtered_words", "tf", num_features),
            IDF(inputCol="tf", outputCol="features", minDocFreq=min_doc_freq),
            LogisticRegression(featuresCol="features", labelCol=label, regParam=reg_param),
        ]
    )


def fit_classifier(features: DataFrame, label: str = LABEL, features_col: str = "features", reg_param: float = 0.0):
    """The model's last stage, fitted on an already featurised table."""
    return LogisticRegression(featuresCol=features_col, labelCol=label, regParam=reg_param).fit(features)


def select_scored(df: DataFrame, *keys: str) -> DataFrame:
    """Keep ``keys``, ``created_at``, ``videoTitle``, ``videoId``, ``comment`` and ``prediction``."""
    return df.select(*keys, "created_at", "videoTitle", "videoId", "comment", "prediction")


def fit_sentiment_model(posts: DataFrame, **params) -> PipelineModel:
    """Fit the pipeline on the usable rows of ``posts``."""
    label = params.get("label", LABEL)
    text = params.get("text", TEXT)
    return sentiment_pipeline(**params).fit(training_rows(posts, label, text))


def training_fingerprint(posts: DataFrame, label: str = LABEL, text: str = TEXT, **params) -> str:
    """A content fingerprint of the training rows and the model parameters."""
    rows = training_rows(posts, label, text).select(F.xxhash64(F.col("id"), F.col(label), F.col(text)).alias("h"))
    r = rows.agg(F.count(F.lit(1)).alias("n"), F.bit_xor("h").alias("x"), F.sum(F.shiftrightunsigned("h", 32)).alias("s")).first()
    key = f"{r['n']}:{r['x']}:{r['s']}:{label}:{text}:{sorted(params.items())}:{len(stop_words())}"
    return hashlib.sha1(key.encode()).hexdigest()[:20]


def model_path(spark: SparkSession, fingerprint: str) -> str:
    """Folder of the saved model for one training fingerprint."""
    return f"{state_root(spark)}/models/sentiment-{fingerprint}"


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> str:
    """Save ``model`` in a new folder under ``path``, then mark it complete.

    Readers load only the folder named by the ``_COMPLETE`` marker, so they
    never see a partial model; nothing saved earlier is deleted.
    """
    name = uuid.uuid4().hex[:12]
    model.write().save(f"{path}/{name}/model")
    write_marker(spark, f"{path}/_COMPLETE", name)
    return f"{path}/{name}"


def load_model(spark: SparkSession, path: str) -> PipelineModel | None:
    """Load the completely saved model under ``path``, or None."""
    name = read_marker(spark, f"{path}/_COMPLETE")
    if not name:
        return None
    return PipelineModel.load(f"{path}/{name.strip()}/model")


def saved_or_fitted_model(spark: SparkSession, posts: DataFrame, **params) -> PipelineModel:
    """The saved model for these training rows, fitting and saving it on first use."""
    path = model_path(spark, training_fingerprint(posts, **params))
    model = load_model(spark, path)
    if model is None:
        model = fit_sentiment_model(posts, **params)
        save_model(spark, model, path)
    return model


def score(model: PipelineModel, df: DataFrame, text: str = TEXT, probability: bool = False) -> DataFrame:
    """Add ``prediction`` (0.0 or 1.0), and with ``probability`` the positive probability.

    Rows with null text cannot be tokenised and must be filtered first; the
    model's intermediate columns are dropped.
    """
    out = model.transform(df)
    if probability:
        out = out.withColumn("_p", vector_to_array("probability")[1])
    drop = [c for c in MODEL_COLUMNS if c != "prediction" and c not in df.columns]
    out = out.drop(*drop)
    return out.withColumnRenamed("_p", "probability") if probability else out


def accuracy(model: PipelineModel, labelled: DataFrame, label: str = LABEL) -> DataFrame:
    """One row: ``rows``, ``correct`` and ``accuracy`` of the model on ``labelled``."""
    scored = score(model, labelled)
    agg = scored.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("prediction") == F.col(label).cast("double")).alias("correct"))
    return agg.select("rows", "correct", F.try_divide(F.col("correct").cast("double"), F.col("rows")).alias("accuracy"))
