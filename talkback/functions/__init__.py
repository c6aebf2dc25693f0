"""Column functions: decoding, time formats, words, JSON, IP numbers, shares."""

from talkback.functions.decode import decode_comments, format_created_at, parse_iso_time, utf8_text
from talkback.functions.jsonfmt import connect_envelope, envelope_payload, to_json_documents
from talkback.functions.network import ipv4_number
from talkback.functions.shares import sentiment_percentages
from talkback.functions.text import words

__all__ = [
    "connect_envelope",
    "decode_comments",
    "envelope_payload",
    "format_created_at",
    "ipv4_number",
    "parse_iso_time",
    "sentiment_percentages",
    "to_json_documents",
    "utf8_text",
    "words",
]
