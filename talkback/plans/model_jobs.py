"""Jobs that train, inspect and apply the sentiment model.

The model is fitted on the usable rows of the labelled posts and saved
under the shared folder keyed by a fingerprint of those rows; every scoring
job loads it (fitting it once if absent).  Scored rows that feed per-video
figures are written once to the shared folder before counting, so scoring runs once even though
the rows are read twice (for the counts and for the rows themselves).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback.functions.decode import format_created_at
from talkback.functions.jsonfmt import to_json_documents
from talkback.operators import aggregates, features, harvest, validation
from talkback.operators import model as sentiment
from talkback.operators.recent import recent_rows
from talkback.plans.inputs import charts, decoded_comments, threads, training_posts, with_text
from talkback.session import job_dir, materialize, table_path, use_utc
from talkback.sinks.search import folder_index_read, folder_index_upsert
from talkback.sinks.versioned import write_version
from talkback.sources.training import read_training_csv

SHARE_COLUMNS = ("positive_comments", "negative_comments", "positive_percentage", "negative_percentage")


def sentiment_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved model fitted on the folder's training posts."""
    return sentiment.saved_or_fitted_model(spark, training_posts(spark, folder))


def training_label_balance(spark: SparkSession, folder: str) -> DataFrame:
    """How the labelled posts split over (positive, negative) values, before fitting."""
    return sentiment.label_balance(training_posts(spark, folder))


TRAINING_LABEL_BALANCE_SQL = """SELECT positive, negative, COUNT(*) AS rows, COUNT(DISTINCT id) AS posts, COUNT(comment) AS with_text,
    COALESCE(positive IN (0, 1), false) AS usable
FROM training_posts GROUP BY positive, negative"""


def validate_training_rows(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    """Posts that cannot be trained on, with the reason, written to a quarantine table."""
    rejected = sentiment.rejected_training_rows(training_posts(spark, folder))
    path = quarantine or f"{job_dir(spark, 'validate_training_rows', table_path(folder, 'training_posts'))}/quarantine"
    return spark.read.parquet(write_version(rejected, path))


VALIDATE_TRAINING_ROWS_SQL = """SELECT id, positive, comment, CASE WHEN comment IS NULL THEN 'no_text' ELSE 'bad_label' END AS reason
FROM training_posts WHERE comment IS NULL OR positive IS NULL OR positive NOT IN (0, 1)"""


def term_document_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows holding each filtered token, to choose a minimum document frequency."""
    return features.document_frequencies(sentiment.training_rows(training_posts(spark, folder)))


def weight_by_idf(spark: SparkSession, folder: str, min_doc_freq: int = features.MIN_DOC_FREQ) -> DataFrame:
    """Each used bucket's document frequency and IDF weight over the training rows."""
    return features.idf_weights(sentiment.training_rows(training_posts(spark, folder)), min_doc_freq=min_doc_freq)


def comment_tfidf_features(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment's hashed token counts weighted by the training rows' IDF."""
    tf = features.term_frequencies(decoded_comments(spark, folder), ["partition", "offset"], "comment")
    return features.tfidf_entries(tf, weight_by_idf(spark, folder))


def train_sentiment_model(spark: SparkSession, csv_path: str, **csv_options) -> DataFrame:
    """Fit the model on a labelled CSV, save it for scoring, and report training accuracy.

    Returns one row: ``training_rows`` and ``accuracy`` on those rows (a
    measure of fit, not of generalisation).
    """
    use_utc(spark)
    posts = read_training_csv(spark, csv_path, **csv_options)
    model = sentiment.saved_or_fitted_model(spark, posts)
    acc = sentiment.accuracy(model, sentiment.training_rows(posts))
    return acc.select(F.col("rows").alias("training_rows"), "accuracy")


def model_accuracy(spark: SparkSession, folder: str, labelled: DataFrame | None = None) -> DataFrame:
    """Share of labelled rows the saved model labels correctly (default: its training rows)."""
    posts = training_posts(spark, folder)
    model = sentiment.saved_or_fitted_model(spark, posts)
    return sentiment.accuracy(model, labelled if labelled is not None else sentiment.training_rows(posts))


def cross_validate_sentiment_model(spark: SparkSession, folder: str, folds: int = 5) -> DataFrame:
    """Per fold of the labelled posts, how well a model fitted on the others labels it."""
    return validation.cross_validate(training_posts(spark, folder), folds)


def tune_sentiment_model(spark: SparkSession, folder: str, penalties: Sequence[float] = (0.0, 0.01, 0.1, 1.0), folds: int = 5) -> DataFrame:
    """The accuracy of each penalty on posts not fitted on; the best one's model is saved beside the default.

    :func:`talkback.operators.model.saved_or_fitted_model` finds it by ``reg_param``.
    """
    posts = training_posts(spark, folder)
    found = validation.penalty_accuracies(posts, penalties, folds)
    sentiment.saved_or_fitted_model(spark, posts, reg_param=next(p for p, _, chosen in found if chosen))
    return spark.createDataFrame(found, "penalty DOUBLE, accuracy DOUBLE, chosen BOOLEAN")


def score_comments_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every decoded comment with text, scored: positive probability and prediction."""
    rows = with_text(decoded_comments(spark, folder))
    scored = sentiment.score(sentiment_model(spark, folder), rows, probability=True)
    return scored.select("partition", "offset", "videoId", "comment", "probability", "prediction")


def scored_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Scored comment messages with text and video, time formatted."""
    rows = with_text(decoded_comments(spark, folder)).where(F.col("videoId").isNotNull())
    rows = rows.withColumn("created_at", format_created_at("created_at"))
    return sentiment.select_scored(sentiment.score(sentiment_model(spark, folder), rows), "partition", "offset")


def backfill_video_sentiment(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Score the whole comment topic and attach all-time per-video counts and shares.

    The result replaces any earlier backfill in the result table at ``out``
    (default: under the job folder): it is written as a new version and
    published, then read back from there.
    """
    joined = aggregates.attach_video_counts(materialize(scored_topic(spark, folder)))
    result = joined.select("partition", "offset", "videoId", "created_at", "videoTitle", "comment", "prediction", *SHARE_COLUMNS)
    path = out or f"{job_dir(spark, 'backfill_video_sentiment', table_path(folder, 'topic_messages'))}/results"
    return spark.read.parquet(write_version(result, path))


def result_documents(results: DataFrame, topic: str = "comments") -> DataFrame:
    """``(doc_id, document)``: id from the topic position, document as JSON without nulls."""
    doc_id = F.concat(F.lit(f"{topic}-"), F.col("partition").cast("string"), F.lit("-"), F.col("offset").cast("string"))
    doc = to_json_documents("videoId", "created_at", "videoTitle", "comment", "prediction", *SHARE_COLUMNS)
    return results.select(doc_id.alias("doc_id"), doc.alias("document"))


def index_result_documents(spark: SparkSession, folder: str, index: str | None = None) -> DataFrame:
    """Upsert the backfill's rows as search documents keyed by topic position.

    Writing the same rows again replaces documents with the same id.  With
    the default folder index the current documents are returned.
    """
    docs = result_documents(backfill_video_sentiment(spark, folder))
    path = index or f"{job_dir(spark, 'index_result_documents', table_path(folder, 'topic_messages'))}/index"
    folder_index_upsert(spark, docs, path)
    return folder_index_read(spark, path)


def recent_video_sentiment(spark: SparkSession, folder: str, now=None, minutes: int = 15) -> DataFrame:
    """Per video: counts and shares over the comments of the last ``minutes``."""
    recent = recent_rows(decoded_comments(spark, folder), now, minutes)
    rows = with_text(recent).where(F.col("videoId").isNotNull())
    scored = sentiment.score(sentiment_model(spark, folder), rows)
    return aggregates.video_shares(scored).select("videoId", *SHARE_COLUMNS)


def scored_harvest(spark: SparkSession, folder: str, regions: Iterable[str] | None) -> DataFrame:
    """Harvested comment records with text and video, scored."""
    records = harvest.harvest_comments(charts(spark, folder), threads(spark, folder), regions)
    rows = with_text(records).where(F.col("videoId").isNotNull())
    return sentiment.score(sentiment_model(spark, folder), rows)


def score_harvested_comments(spark: SparkSession, folder: str, regions: Iterable[str] = ("IT",)) -> DataFrame:
    """Score harvested comment records and attach per-crawl, per-video counts and shares."""
    joined = aggregates.attach_video_counts(materialize(scored_harvest(spark, folder, regions)), keys=("crawl_id", "videoId"))
    return joined.select(
        "chart_response_id", "position", "thread_response_id", "thread_position", "crawl_id", "videoId", "videoTitle", "comment",
        "prediction", *SHARE_COLUMNS,
    )


def video_sentiment_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Per region and video: harvested comment sentiment across all crawls."""
    shares = aggregates.video_shares(scored_harvest(spark, folder, None), keys=("region", "videoId"))
    return shares.select("region", "videoId", *SHARE_COLUMNS)
