"""Text features exactly as the sentiment model reads them.

Tokens come from Spark ML's ``Tokenizer`` (lower-case, split at each
whitespace character, trailing empty tokens dropped) and the Italian
``StopWordsRemover`` list; buckets from ``HashingTF`` (MurmurHash3 x86
32-bit, seed 42, of the token's UTF-8 bytes, modulo the bucket count).
Using the model's own stages keeps these tables and the model in step.

Sparse vectors are unpacked to ``(bucket, value)`` rows through Spark's JSON
writer and reader, which keeps the work in the JVM.
"""

from __future__ import annotations

from pyspark.ml.feature import HashingTF, StopWordsRemover, Tokenizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Number of hashed buckets of the model's term frequencies.
NUM_FEATURES = 65536
#: Buckets seen in fewer training rows than this get weight 0.
MIN_DOC_FREQ = 5
#: Language of the default stop-word list.
STOP_LANGUAGE = "italian"


def stop_words(language: str = STOP_LANGUAGE) -> list[str]:
    """Spark's default stop-word list for ``language``."""
    return list(StopWordsRemover.loadDefaultStopWords(language))


def tokenizer(text: str = "comment", out: str = "words") -> Tokenizer:
    """The model's tokenizer stage: lower-case, split at each whitespace character."""
    return Tokenizer(inputCol=text, outputCol=out)


def stop_word_remover(words: str = "words", out: str = "filtered_words", stop: list[str] | None = None) -> StopWordsRemover:
    """The model's stop-word stage (Italian list by default, case ignored)."""
    return StopWordsRemover(inputCol=words, outputCol=out, stopWords=stop if stop is not None else stop_words())


def hashing_tf(words: str = "filtered_words", out: str = "tf", num_features: int = NUM_FEATURES) -> HashingTF:
    """The model's hashing stage: raw token counts in ``num_features`` buckets."""
    return HashingTF(numFeatures=num_features, inputCol=words, outputCol=out)


def tokenize(df: DataFrame, text: str = "comment", out: str = "words") -> DataFrame:
    """Add the model's tokens of ``text``; null text must be filtered first."""
    return tokenizer(text, out).transform(df)


def remove_stop_words(df: DataFrame, words: str = "words", out: str = "filtered_words", stop: list[str] | None = None) -> DataFrame:
    """Drop stop words ignoring case; order, repeats and empty tokens stay."""
    return stop_word_remover(words, out, stop).transform(df)


def filtered_tokens(df: DataFrame, text: str = "comment", stop: list[str] | None = None) -> DataFrame:
    """Add ``words`` and ``filtered_words`` for rows with non-null text."""
    return remove_stop_words(tokenize(df.where(F.col(text).isNotNull()), text), stop=stop)


def sparse_entries(df: DataFrame, vector: str, keep: list[str], index: str = "bucket", value: str = "value") -> DataFrame:
    """One row per stored entry of a sparse ML vector column."""
    unpacked = df.select(*keep, F.unwrap_udt(vector).alias("_v"))
    pairs = unpacked.select(*keep, F.explode(F.arrays_zip(F.col("_v.indices").alias("i"), F.col("_v.values").alias("x"))).alias("_e"))
    return pairs.select(*keep, F.col("_e.i").alias(index), F.col("_e.x").alias(value))


def term_frequencies(df: DataFrame, keep: list[str], text: str = "comment", num_features: int = NUM_FEATURES) -> DataFrame:
    """``(keep..., bucket, tf)``: filtered tokens counted per hashed bucket, one row per used bucket."""
    tf = hashing_tf(num_features=num_features).transform(filtered_tokens(df, text))
    return sparse_entries(tf, "tf", keep, "bucket", "tf")


def document_frequencies(training: DataFrame, text: str = "comment") -> DataFrame:
    """``(term, docs)``: training rows holding each filtered token at least once."""
    tokens = filtered_tokens(training, text).select(F.explode(F.array_distinct("filtered_words")).alias("term"))
    return tokens.groupBy("term").agg(F.count(F.lit(1)).alias("docs"))


def idf_weights(training: DataFrame, text: str = "comment", min_doc_freq: int = MIN_DOC_FREQ, num_features: int = NUM_FEATURES) -> DataFrame:
    """``(bucket, doc_freq, weight)`` with weight ``ln((N+1)/(df+1))``, or 0 below ``min_doc_freq``.

    The same weights as Spark ML's ``IDF`` fitted on the same rows.  At most
    ``num_features`` rows result, so the table is safe to broadcast.
    """
    rows = training.where(F.col(text).isNotNull())
    n = rows.count()
    buckets = term_frequencies(rows.withColumn("_doc", F.lit(1)), ["_doc"], text, num_features)
    df = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("doc_freq"))
    weight = F.when(F.col("doc_freq") >= min_doc_freq, F.log((F.lit(n) + 1.0) / (F.col("doc_freq") + 1.0))).otherwise(F.lit(0.0))
    return df.select(F.col("bucket").cast("int"), F.col("doc_freq").cast("bigint"), weight.cast("double").alias("weight"))


def tfidf_entries(tf: DataFrame, weights: DataFrame) -> DataFrame:
    """Scale ``tf`` rows by their bucket's weight (0 for a bucket no training row holds).

    ``weights`` has at most one row per bucket, a proven bound, so it is broadcast.
    """
    w = F.broadcast(weights.select(F.col("bucket").alias("_b"), F.col("weight").alias("_w")))
    joined = tf.join(w, tf["bucket"] == F.col("_b"), "left")
    cols = [c for c in tf.columns if c != "tf"]
    return joined.select(*cols, (F.col("tf") * F.coalesce(F.col("_w"), F.lit(0.0))).alias("value"))
