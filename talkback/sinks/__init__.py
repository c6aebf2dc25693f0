"""Sinks: topics, line files, partitioned result tables and a search index."""
