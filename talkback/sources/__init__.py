"""Scans and streams: saved responses, request events, topics, CSV and logs."""

from talkback.sources.files import read_line_stream, read_request_stream, read_table, read_table_stream
from talkback.sources.responses import read_chart_responses, read_thread_responses
from talkback.sources.topic import read_topic, replay_topic
from talkback.sources.training import read_training_csv, read_training_posts

__all__ = [
    "read_chart_responses",
    "read_line_stream",
    "read_request_stream",
    "read_table",
    "read_table_stream",
    "read_thread_responses",
    "read_topic",
    "read_training_csv",
    "read_training_posts",
    "replay_topic",
]
