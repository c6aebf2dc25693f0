"""talkback: comment-sentiment analytics on Spark.

The package measures how viewers feel about trending videos. It flattens
saved video-API responses into comment records, cleans and relays posted
JSON events onto a topic, trains a TF-IDF and logistic-regression model with
Spark ML, scores comments in batch and with Structured Streaming, attaches
each video's positive and negative shares, and writes the results to tables,
topics, text folders or a search index.

Every function takes and returns DataFrames (or starts a StreamingQuery), so
the same logic serves bounded tables and unbounded streams.
"""

__version__ = "0.1.0"
