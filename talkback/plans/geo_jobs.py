"""Jobs over posted messages: lexicon sentiment and IP location.

The range table is turned into an equi-join on 16-bit address prefixes, so
locating an address is a hash or broadcast join rather than a nested loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback import schemas
from talkback.functions.network import ipv4_number
from talkback.operators.joins import locate
from talkback.operators.lexicon import lexicon_scores
from talkback.plans.inputs import table
from talkback.session import job_dir, table_path, use_utc
from talkback.sources.files import read_table_stream
from talkback.streaming.jobs import enrich_geo, run_geo_enrichment
from talkback.streaming.runner import run_until_done

ENRICHED = "event_id BIGINT, message STRING, ip STRING, score DOUBLE, sentiment STRING, country STRING, city STRING"


def enriched_events(spark: SparkSession, folder: str) -> DataFrame:
    """Every posted message with its lexicon score and label and its IP's location."""
    events = table(spark, folder, "geo_events", schemas.GEO_EVENT)
    return enrich_geo(events, table(spark, folder, "lexicon"), table(spark, folder, "ip_ranges"))


def enrich_geo_messages(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stream posted messages, enrich them, and append them to a JSON-lines folder.

    The stream runs to the end of the available input against a checkpoint
    (a rerun appends nothing twice); the enriched events are then read back
    from the folder.
    """
    use_utc(spark)
    base = job_dir(spark, "enrich_geo_messages", table_path(folder, "geo_events"))
    out = out or f"{base}/events"
    stream = read_table_stream(spark, folder, "geo_events", schemas.GEO_EVENT)
    q = run_geo_enrichment(stream, table(spark, folder, "lexicon"), table(spark, folder, "ip_ranges"), out, f"{base}/checkpoint", available_now=True)
    run_until_done(q)
    return spark.read.schema(ENRICHED).json(out).drop("batch_id")


_WORDS = r"regexp_extract_all(lower(e.message), '[\pL\p{Nd}]+')"
_IP_OK = r"regexp_full_match(e.ip, '((0|[1-9][0-9]{0,2})\.){3}(0|[1-9][0-9]{0,2})')"

#: DuckDB: posted messages scored and located.
ENRICH_GEO_MESSAGES_SQL = f"""WITH s AS (
    SELECT e.event_id, e.message, e.ip,
        COALESCE((SELECT SUM(l.weight) FROM unnest({_WORDS}) AS t(w) JOIN lexicon l ON l.term = t.w), 0.0) AS score,
        CASE WHEN {_IP_OK} AND list_max(list_transform(string_split(e.ip, '.'), lambda x: CAST(x AS INTEGER))) <= 255
             THEN CAST(string_split(e.ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(e.ip, '.')[2] AS BIGINT) * 65536
                + CAST(string_split(e.ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(e.ip, '.')[4] AS BIGINT) END AS num
    FROM geo_events e),
m AS (
    SELECT s.*, r.country, r.city FROM s LEFT JOIN ip_ranges r ON s.num BETWEEN r.ip_start AND r.ip_end
    QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY r.ip_start DESC NULLS LAST) = 1)
SELECT event_id, message, ip, score,
    CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS sentiment, country, city
FROM m"""


def geo_sentiment_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Positive, negative and neutral posted messages per located country (null: unlocated)."""
    e = enriched_events(spark, folder)
    return e.groupBy("country").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
        F.count_if(F.col("sentiment") == "neutral").alias("neutral"),
        F.avg("score").alias("mean_score"),
    )


GEO_SENTIMENT_BY_COUNTRY_SQL = f"""WITH e AS ({ENRICH_GEO_MESSAGES_SQL})
SELECT country, COUNT(*) AS messages, COUNT(*) FILTER (WHERE sentiment = 'positive') AS positive,
    COUNT(*) FILTER (WHERE sentiment = 'negative') AS negative, COUNT(*) FILTER (WHERE sentiment = 'neutral') AS neutral,
    AVG(score) AS mean_score
FROM e GROUP BY country"""


def geoip_database_location(spark: SparkSession, folder: str) -> DataFrame:
    """The location fields added to each posted message from the IP range table.

    ``ip_number`` is the address as a number (null when invalid), ``located``
    whether a range holds it, and ``country`` and ``city`` the range's.
    """
    events = table(spark, folder, "geo_events", schemas.GEO_EVENT).select("event_id", "ip")
    numbered = events.withColumn("ip_number", ipv4_number("ip"))
    located = locate(numbered, "ip_number", table(spark, folder, "ip_ranges"), ("country", "city"), key="event_id")
    return located.select("event_id", "ip", "ip_number", F.col("country").isNotNull().alias("located"), "country", "city")


def plugin_message_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """A per-message sentiment score of each posted message from the word-weight lexicon.

    ``matched_words`` counts the message's words found in the lexicon;
    ``score`` sums their weights and ``sentiment`` is its sign.
    """
    events = table(spark, folder, "geo_events", schemas.GEO_EVENT).select("event_id", "message")
    lex = table(spark, folder, "lexicon")
    scored = lexicon_scores(events, lex, "message", keys=["event_id"], matches="matched_words")
    return scored.select("event_id", "message", "matched_words", "score", "sentiment")


#: DuckDB: the address as a number when valid.
_IP_NUMBER = rf"""CASE WHEN {_IP_OK} AND list_max(list_transform(string_split(e.ip, '.'), lambda x: CAST(x AS INTEGER))) <= 255
    THEN CAST(string_split(e.ip, '.')[1] AS BIGINT) * 16777216 + CAST(string_split(e.ip, '.')[2] AS BIGINT) * 65536
       + CAST(string_split(e.ip, '.')[3] AS BIGINT) * 256 + CAST(string_split(e.ip, '.')[4] AS BIGINT) END"""

GEOIP_DATABASE_LOCATION_SQL = f"""WITH n AS (SELECT e.event_id, e.ip, {_IP_NUMBER} AS ip_number FROM geo_events e),
m AS (
    SELECT n.*, r.country, r.city FROM n LEFT JOIN ip_ranges r ON n.ip_number BETWEEN r.ip_start AND r.ip_end
    QUALIFY row_number() OVER (PARTITION BY n.event_id ORDER BY r.ip_start DESC NULLS LAST) = 1)
SELECT event_id, ip, ip_number, country IS NOT NULL AS located, country, city FROM m"""

PLUGIN_MESSAGE_SENTIMENT_SQL = f"""WITH s AS (
    SELECT e.event_id, e.message,
        COALESCE((SELECT COUNT(*) FROM unnest({_WORDS}) AS t(w) JOIN lexicon l ON l.term = t.w), 0) AS matched_words,
        COALESCE((SELECT SUM(l.weight) FROM unnest({_WORDS}) AS t(w) JOIN lexicon l ON l.term = t.w), 0.0) AS score
    FROM geo_events e)
SELECT event_id, message, CAST(matched_words AS BIGINT) AS matched_words, score,
    CASE WHEN score > 0 THEN 'positive' WHEN score < 0 THEN 'negative' ELSE 'neutral' END AS sentiment
FROM s"""
