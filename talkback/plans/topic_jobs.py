"""Jobs over the comment topic read as a bounded table.

Each message is decoded once by Spark's JSON reader (see
:mod:`talkback.functions.decode`); the jobs then select, count, tokenise or
score.  Keys are the message's ``(partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback.functions.decode import decode_comments, format_created_at, utf8_text
from talkback.operators import aggregates, features, keywords
from talkback.operators.lexicon import lexicon_scores
from talkback.operators.recent import recent_rows
from talkback.plans.inputs import comment_messages, decoded_comments, table, with_text
from talkback.session import materialize

KEY = ("partition", "offset")

#: DuckDB: the comment topic decoded like the jobs decode it.
DECODED_COMMENTS_CTE = r"""
raw AS (
    SELECT "partition", "offset", "timestamp", value AS raw_value, TRY(decode(value)) AS v
    FROM topic_messages WHERE topic = 'comments'
),
obj AS (
    SELECT "partition", "offset", "timestamp", raw_value,
           CASE WHEN json_valid(v) AND json_type(CAST(v AS JSON)) = 'OBJECT' THEN CAST(v AS JSON) END AS o
    FROM raw
),
decoded AS (
    SELECT "partition", "offset", "timestamp", raw_value,
        CASE json_type(o, '$.created_at')
            WHEN 'VARCHAR' THEN TRY_CAST(json_extract_string(o, '$.created_at') AS TIMESTAMPTZ)
            WHEN 'BIGINT' THEN to_timestamp(CAST(json_extract_string(o, '$.created_at') AS BIGINT))
            WHEN 'UBIGINT' THEN to_timestamp(CAST(json_extract_string(o, '$.created_at') AS BIGINT))
        END AS created_at,
        json_extract_string(o, '$.videoTitle') AS videoTitle,
        json_extract_string(o, '$.comment') AS comment,
        json_extract_string(o, '$.videoId') AS videoId
    FROM obj
)"""

#: DuckDB: whole-second UTC text of a timestamp.
_FMT = "strftime(timezone('UTC', {c}), '%Y-%m-%dT%H:%M:%S')"



def _words(c: str) -> str:
    """DuckDB: lower-cased words (runs of letters and decimal digits) of column ``c``."""
    return "regexp_extract_all(lower(" + c + r"), '[\pL\p{Nd}]+')"


def _terms(src: str) -> str:
    """DuckDB: messages of ``src`` holding each word."""
    return f"""SELECT term, COUNT(*) AS comments FROM (
    SELECT DISTINCT "partition", "offset", unnest({_words("comment")}) AS term FROM {src} WHERE comment IS NOT NULL
) GROUP BY term"""


def replay_comment_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment message decoded into a comment record, undecodable ones as nulls."""
    d = decoded_comments(spark, folder)
    return d.select("partition", "offset", "timestamp", "created_at", "videoId", "videoTitle", "comment")


REPLAY_COMMENT_TOPIC_SQL = f"""WITH {DECODED_COMMENTS_CTE}
SELECT "partition", "offset", "timestamp", created_at, videoId, videoTitle, comment FROM decoded"""


def format_created_at_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each comment message's time as whole-second UTC text (fractions cut off)."""
    d = decoded_comments(spark, folder)
    return d.select("partition", "offset", format_created_at("created_at").alias("created_at"))


FORMAT_CREATED_AT_SQL = f"""WITH {DECODED_COMMENTS_CTE}
SELECT "partition", "offset", {_FMT.format(c="created_at")} AS created_at FROM decoded"""


def undecodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages that cannot be scored, with the reason and the raw value as text.

    ``unreadable``: nothing decodes; ``no_comment``: the comment is null;
    ``no_video``: a comment without a video.  An empty comment is scorable.
    """
    d = decode_comments(comment_messages(spark, folder), keep=("partition", "offset", "value"))
    all_null = F.col("created_at").isNull() & F.col("videoTitle").isNull() & F.col("comment").isNull() & F.col("videoId").isNull()
    reason = F.when(all_null, "unreadable").when(F.col("comment").isNull(), "no_comment").otherwise("no_video")
    bad = d.where(F.col("comment").isNull() | F.col("videoId").isNull())
    return bad.select("partition", "offset", reason.alias("reason"), utf8_text("value").alias("value"))


UNDECODABLE_MESSAGES_SQL = f"""WITH {DECODED_COMMENTS_CTE}
SELECT "partition", "offset",
    CASE WHEN created_at IS NULL AND videoTitle IS NULL AND comment IS NULL AND videoId IS NULL THEN 'unreadable'
         WHEN comment IS NULL THEN 'no_comment' ELSE 'no_video' END AS reason,
    TRY(decode(raw_value)) AS value
FROM decoded WHERE comment IS NULL OR videoId IS NULL"""


def recent_comments(spark: SparkSession, folder: str, now=None, minutes: int = 15) -> DataFrame:
    """Decoded comments of the last ``minutes`` before ``now`` (default: the latest time)."""
    d = recent_rows(decoded_comments(spark, folder), now, minutes)
    return d.select("partition", "offset", format_created_at("created_at").alias("created_at"), "videoId", "videoTitle", "comment")


_RECENT_CTE = f"""{DECODED_COMMENTS_CTE},
bounds AS (SELECT max(date_trunc('second', created_at)) AS hi FROM decoded),
recent AS (
    SELECT d.* FROM decoded d, bounds b
    WHERE date_trunc('second', d.created_at) BETWEEN b.hi - INTERVAL 15 MINUTE AND b.hi
)"""

RECENT_COMMENTS_SQL = f"""WITH {_RECENT_CTE}
SELECT "partition", "offset", {_FMT.format(c="created_at")} AS created_at, videoId, videoTitle, comment FROM recent"""


def top_commented_videos(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` videos with most comment messages, with their distinct texts and rank."""
    return aggregates.top_videos_by_messages(decoded_comments(spark, folder), k=k)


TOP_COMMENTED_VIDEOS_SQL = f"""WITH {DECODED_COMMENTS_CTE}
SELECT videoId, COUNT(*) AS messages, COUNT(DISTINCT comment) AS distinct_comments,
       CAST(row_number() OVER (ORDER BY COUNT(*) DESC, videoId) AS INTEGER) AS rank
FROM decoded WHERE videoId IS NOT NULL GROUP BY videoId QUALIFY rank <= 10"""


def approx_distinct_comments_per_video(spark: SparkSession, folder: str) -> DataFrame:
    """Per video: messages and an estimate of distinct comment texts (exact when small)."""
    return aggregates.distinct_texts_per_video(decoded_comments(spark, folder))


EXACT_DISTINCT_COMMENTS_PER_VIDEO_SQL = f"""WITH {DECODED_COMMENTS_CTE}
SELECT videoId, COUNT(*) AS messages, COUNT(DISTINCT comment) AS distinct_comments
FROM decoded WHERE videoId IS NOT NULL GROUP BY videoId"""


def comment_term_counts(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    """Messages holding each word at least once; with ``k``, only the top ``k``."""
    return aggregates.term_counts(decoded_comments(spark, folder), "comment", k)


COMMENT_TERM_COUNTS_SQL = f"""WITH {DECODED_COMMENTS_CTE}
{_terms("decoded")}"""


def approx_top_terms(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words over all comments, ranked (counts are exact)."""
    return aggregates.top_terms(decoded_comments(spark, folder), "comment", k)


APPROX_TOP_TERMS_SQL = f"""WITH {DECODED_COMMENTS_CTE}, counts AS ({_terms("decoded")})
SELECT term, comments, CAST(row_number() OVER (ORDER BY comments DESC, term) AS INTEGER) AS rank
FROM counts QUALIFY rank <= 100"""


def video_keywords(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` words that most set each video's comments apart from those of other videos."""
    return keywords.video_keywords(decoded_comments(spark, folder), k)


def recent_term_counts(spark: SparkSession, folder: str, now=None, minutes: int = 15, k: int | None = None) -> DataFrame:
    """Word counts over the last ``minutes`` of comments, for the live word panel."""
    recent = recent_rows(decoded_comments(spark, folder), now, minutes)
    return aggregates.term_counts(recent, "comment", k)


RECENT_TERM_COUNTS_SQL = f"""WITH {_RECENT_CTE}
{_terms("recent")}"""


def tokenize_comments(spark: SparkSession, folder: str) -> DataFrame:
    """The model's lower-case whitespace tokens of every comment with text."""
    d = with_text(decoded_comments(spark, folder))
    return features.tokenize(d, "comment", "words").select("partition", "offset", "words")


TOKENIZE_COMMENTS_SQL = f"""WITH {DECODED_COMMENTS_CTE}
SELECT "partition", "offset",
    CASE WHEN comment = '' THEN ['']
         WHEN regexp_replace(comment, '[ \\t\\n\\x0B\\f\\r]+$', '') = '' THEN CAST([] AS VARCHAR[])
         ELSE string_split_regex(regexp_replace(lower(comment), '[ \\t\\n\\x0B\\f\\r]+$', ''), '[ \\t\\n\\x0B\\f\\r]') END AS words
FROM decoded WHERE comment IS NOT NULL"""


def remove_stop_words(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment's tokens without Italian stop words (ignoring case)."""
    d = features.filtered_tokens(decoded_comments(spark, folder), "comment")
    return d.select("partition", "offset", "filtered_words")


def hash_term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment's filtered tokens counted in 65,536 hashed buckets, one row per used bucket."""
    d = decoded_comments(spark, folder)
    return features.term_frequencies(d, list(KEY), "comment")


def lexicon_comment_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Lexicon score and label of every comment with text; no training step."""
    d = with_text(decoded_comments(spark, folder))
    scored = lexicon_scores(d, table(spark, folder, "lexicon"), "comment", keys=list(KEY))
    return scored.select("partition", "offset", "videoId", "score", "sentiment")


_LEXICON_CTE = f"""{DECODED_COMMENTS_CTE},
scored AS (
    SELECT d.*, COALESCE((
        SELECT SUM(l.weight) FROM unnest({_words("d.comment")}) AS w(t) JOIN lexicon l ON l.term = w.t
    ), 0.0) AS score
    FROM decoded d WHERE d.comment IS NOT NULL
)"""

LEXICON_COMMENT_SENTIMENT_SQL = f"""WITH {_LEXICON_CTE}
SELECT "partition", "offset", videoId, score,
    CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM scored"""


def _lexicon_predictions(spark: SparkSession, folder: str) -> DataFrame:
    d = with_text(decoded_comments(spark, folder)).where(F.col("videoId").isNotNull())
    scored = lexicon_scores(d, table(spark, folder, "lexicon"), "comment", keys=list(KEY))
    return scored.withColumn("prediction", F.when(F.col("score") > 0, 1.0).otherwise(0.0))


def video_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative comments per video, lexicon labels standing in for predictions."""
    return aggregates.video_counts(_lexicon_predictions(spark, folder))


VIDEO_SENTIMENT_COUNTS_SQL = f"""WITH {_LEXICON_CTE}
SELECT videoId, COUNT(*) FILTER (WHERE score > 0) AS positive_comments, COUNT(*) FILTER (WHERE score <= 0) AS negative_comments
FROM scored WHERE videoId IS NOT NULL GROUP BY videoId"""


def video_sentiment_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Every comment with its video's counts and shares over the whole topic, lexicon-labelled."""
    scored = _lexicon_predictions(spark, folder).withColumn("created_at", format_created_at("created_at"))
    cols = ("partition", "offset", "videoId", "created_at", "videoTitle", "comment", "prediction")
    # Decoding and word extraction dominate; write the scored rows once for both reads.
    joined = aggregates.attach_video_counts(materialize(scored.select(*cols)))
    return joined.select(
        "partition", "offset", "videoId", "created_at", "videoTitle", "comment", "prediction",
        "positive_comments", "negative_comments", "positive_percentage", "negative_percentage",
    )


VIDEO_SENTIMENT_SHARES_SQL = f"""WITH {_LEXICON_CTE},
p AS (SELECT *, CASE WHEN score > 0 THEN 1.0 ELSE 0.0 END AS prediction FROM scored WHERE videoId IS NOT NULL),
c AS (SELECT videoId, COUNT(*) FILTER (WHERE prediction = 1.0) AS positive_comments,
             COUNT(*) FILTER (WHERE prediction = 0.0) AS negative_comments FROM p GROUP BY videoId)
SELECT p."partition", p."offset", p.videoId, {_FMT.format(c="p.created_at")} AS created_at, p.videoTitle, p.comment,
       CAST(p.prediction AS DOUBLE) AS prediction, c.positive_comments, c.negative_comments,
       CAST(c.positive_comments AS DOUBLE) / (c.positive_comments + c.negative_comments) * 100 AS positive_percentage,
       CAST(c.negative_comments AS DOUBLE) / (c.positive_comments + c.negative_comments) * 100 AS negative_percentage
FROM p JOIN c USING (videoId)"""
