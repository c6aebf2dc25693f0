"""Decoding comment messages and formatting their times.

A message value is UTF-8 JSON.  ``videoId``, ``videoTitle`` and ``comment``
are strings (a JSON number gives its text); ``created_at`` is an ISO-8601
time with optional fraction and offset (none meaning UTC) or a JSON number
of epoch seconds.  Keys are case-sensitive and unknown keys are ignored.  A
null, empty, non-JSON or non-object value decodes to all nulls, and a bad
time nulls only the time.  Text after the object makes a value non-JSON.
Everything runs in Spark's JSON reader; a fraction's trailing zeros are lost
where a number gives text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkback import schemas

#: Whole-second time text of result documents, in UTC with no zone suffix.
CREATED_AT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

#: Reader options that accept standard JSON only.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "timeZone": "UTC"}

PAYLOAD_FIELDS = ("created_at", "videoTitle", "comment", "videoId")

#: A text field's key and the number that is its value.  Quotes within strings are escaped, so keys stand outside.
_TEXT_NUMBER = r'''("(?:comment|videoTitle|videoId)"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}])'''


def utf8_text(value: Column | str) -> Column:
    """Binary value as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col(value).cast("string") if isinstance(value, str) else value.cast("string"))


def decode_comments(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset", "timestamp")) -> DataFrame:
    """Parse each message value into ``created_at, videoTitle, comment, videoId``.

    Columns named in ``keep`` (those present) stay in front.  Extra keys in a
    payload are ignored and a malformed payload gives a row of nulls.
    """
    front = [c for c in keep if c in messages.columns]
    data = _payload_items(F.col("value").cast("string"))
    # Exploding a one-element array evaluates the parser once per message:
    # filters on decoded fields stay above the generator instead of being
    # pushed down with the parse inlined into them.
    parsed = messages.select(*front, F.explode(F.array(data)).alias("_items"))
    parsed = parsed.select(*front, F.when(F.size("_items") == 1, F.get("_items", F.lit(0))).alias("_data"))
    fields = {f: F.col(f"_data.{f}") for f in PAYLOAD_FIELDS}
    fields["created_at"] = _payload_time(fields["created_at"])
    return parsed.select(*front, *[c.alias(f) for f, c in fields.items()])


def _payload_items(text: Column) -> Column:
    """The payloads in ``text`` as an array, which has one item if the text is one object and nothing else."""
    # The reader writes numbers anew where text is wanted; as strings they keep their characters.
    exact = F.regexp_replace(text, _TEXT_NUMBER, '$1"$2"')
    # The reader stops at the end of the first object.  Read as the items of an array,
    # only further items or a bracket could follow it; a bracket is no end within an object.
    items = F.from_json(F.concat(F.lit("["), exact, F.lit("]")), T.ArrayType(schemas.COMMENT_PAYLOAD), STRICT_JSON)
    within = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(~text.rlike(r"\}\s*\]") | within.isNotNull(), items)


def _payload_time(value: Column) -> Column:
    """A JSON string as an ISO-8601 time, a JSON number as epoch seconds, anything else as null."""
    kind = F.schema_of_variant(value)
    seconds = F.try_variant_get(value, "$", "double")
    number = F.timestamp_micros(F.round(seconds * 1_000_000).try_cast("bigint"))
    text = parse_iso_time(F.try_variant_get(value, "$", "string"))
    return F.when(kind == "STRING", text).when(kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)"), number)


def format_created_at(col: Column | str = "created_at") -> Column:
    """Whole-second ``yyyy-MM-dd'T'HH:mm:ss`` text in the session zone (UTC); fractions are cut off."""
    return F.date_format(F.col(col) if isinstance(col, str) else col, CREATED_AT_FORMAT)


def parse_iso_time(text: Column | str) -> Column:
    """ISO-8601 text with a full date as a timestamp (fraction and offset optional), else null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.try_to_timestamp(c))
