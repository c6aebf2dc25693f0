"""The corpus pipeline: from raw documents to token ids in training order.

Each stage of STAGES is a function of (spark, docs, folder).  Its result is
written as Parquet and read again as the next stage's documents, so a lost
executor never leads back beyond one stage.  All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talkback.llm import byte_bpe, line_dedup, mixing, ngram_join, quality_rules
from talkback.session import materialize, table_path


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules, learned from the folder's labels, reject."""
    return quality_rules.kept_documents(docs, spark.read.parquet(table_path(folder, "labels")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier line of the corpus."""
    return line_dedup.without_repeated_lines(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return ngram_join.first_of_each_class(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat documents of small sources, up to twice, and put all into the mixture's order."""
    return mixing.in_mixed_order(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the token ids of each text."""
    return byte_bpe.encode_texts(docs, byte_bpe.ranks_file())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs
