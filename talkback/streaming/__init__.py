"""Structured Streaming jobs: ingest, log shipping, topic draining, scoring.

Every job needs a checkpoint folder; with it a restart resumes where the
last committed micro-batch ended.  File sinks are exactly-once through
their metadata log; table sinks written from ``foreachBatch`` replace the
batch's partition, so a retried batch never adds rows twice.
"""
