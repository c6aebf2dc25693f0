"""JSON documents and the connect schema-and-payload envelope."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_json_documents(*cols: str | Column) -> Column:
    """One JSON object per row of the given columns; null fields are omitted."""
    return F.to_json(F.struct(*cols))


def connect_envelope(payload: Column | str) -> Column:
    """Wrap a line as ``{"schema": {"type": "string", "optional": false}, "payload": line}``."""
    p = F.col(payload) if isinstance(payload, str) else payload
    schema = F.struct(F.lit("string").alias("type"), F.lit(False).alias("optional"))
    return F.to_json(F.struct(schema.alias("schema"), p.cast("string").alias("payload")), {"ignoreNullFields": "false"})


def envelope_payload(text: Column | str) -> Column:
    """The string under ``payload`` of an enveloped JSON object, else null.

    A value that is not a JSON object, or whose payload is missing or not a
    string, gives null.
    """
    t = F.col(text) if isinstance(text, str) else text
    payload = F.variant_get(F.try_parse_json(t), "$.payload", "variant")
    is_string = F.schema_of_variant(payload) == F.lit("STRING")
    return F.when(is_string, F.variant_get(payload, "$", "string"))
