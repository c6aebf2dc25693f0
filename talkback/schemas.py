"""Declared schemas of every input and output.

No job infers a schema: saved responses, request events, topic rows, the
training CSV and comment payloads are all read against these declarations,
so a malformed record can never change the shape of a table.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, TS, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.TimestampType(), T.BinaryType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ERROR = _struct(("code", I), ("message", S))

CHART_ITEM = _struct(
    ("kind", S),
    ("etag", S),
    ("id", S),
    ("snippet", _struct(("publishedAt", S), ("channelId", S), ("title", S), ("channelTitle", S), ("categoryId", S))),
    ("statistics", _struct(("viewCount", S), ("likeCount", S), ("commentCount", S))),
)

#: One saved trending-chart response: one region of one crawl.
CHART_RESPONSE = _struct(
    ("response_id", L),
    ("crawl_id", L),
    ("region", S),
    ("fetched_at", TS),
    ("kind", S),
    ("etag", S),
    ("items", T.ArrayType(CHART_ITEM)),
    ("error", ERROR),
)

COMMENT_SNIPPET = _struct(
    ("authorDisplayName", S),
    ("textDisplay", S),
    ("textOriginal", S),
    ("likeCount", L),
    ("publishedAt", S),
    ("updatedAt", S),
)

THREAD_ITEM = _struct(
    ("id", S),
    ("snippet", _struct(("videoId", S), ("topLevelComment", _struct(("id", S), ("snippet", COMMENT_SNIPPET))), ("totalReplyCount", L))),
)

#: One saved comment-thread response: one fetch for one charted video.
THREAD_RESPONSE = _struct(
    ("response_id", L),
    ("crawl_id", L),
    ("region", S),
    ("videoId", S),
    ("fetched_at", TS),
    ("kind", S),
    ("items", T.ArrayType(THREAD_ITEM)),
    ("error", ERROR),
)

HTTP = _struct(("method", S), ("version", S), ("request", _struct(("mime_type", S), ("body", _struct(("bytes", L))))))

#: A request event as the HTTP listener records it, body fields included.
REQUEST_EVENT = _struct(
    ("received_at", TS),
    ("event_version", S),
    ("http", HTTP),
    ("url", _struct(("domain", S), ("port", I), ("path", S))),
    ("user_agent", _struct(("original", S))),
    ("host", _struct(("ip", S))),
    ("event", _struct(("original", S))),
    ("videoId", S),
    ("videoTitle", S),
    ("created_at", S),
    ("comment", S),
    ("message", S),
    ("tags", T.ArrayType(S)),
)

#: Transport fields that the listener adds and the ingest job removes.
TRANSPORT_FIELDS = ("event_version", "http", "url", "user_agent", "host", "event")

#: The row layout of a message broker topic (the streaming Kafka source's).
TOPIC_ROW = _struct(
    ("key", B),
    ("value", B),
    ("topic", S),
    ("partition", I),
    ("offset", L),
    ("timestamp", TS),
    ("timestampType", I),
)

#: The JSON payload of a comment message.
COMMENT_PAYLOAD = _struct(("created_at", T.VariantType()), ("videoTitle", S), ("comment", S), ("videoId", S))

#: The labelled training corpus, bound by position when read from CSV.
TRAINING_POST = _struct(
    ("id", S),
    ("subjective", I),
    ("positive", I),
    ("negative", I),
    ("ironic", I),
    ("lpositive", I),
    ("lnegative", I),
    ("top", I),
    ("comment", S),
)

ACCESS_LOG_LINE = _struct(("path", S), ("line_no", L), ("message", S))

GEO_EVENT = _struct(("event_id", L), ("received_at", TS), ("message", S), ("ip", S))

IP_RANGE = _struct(("ip_start", L), ("ip_end", L), ("country", S), ("city", S))

LEXICON = _struct(("term", S), ("weight", D))

#: A scored comment with its video's figures, as stored per micro-batch.
RESULT_ROW = _struct(
    ("partition", I),
    ("offset", L),
    ("videoId", S),
    ("created_at", S),
    ("videoTitle", S),
    ("comment", S),
    ("prediction", D),
    ("positive_comments", L),
    ("negative_comments", L),
    ("positive_percentage", D),
    ("negative_percentage", D),
    ("batch_id", L),
)
