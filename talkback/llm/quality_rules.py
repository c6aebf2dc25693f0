"""Quality rules: an ordered list of threshold conjunctions, learned from labelled documents.

Sequential covering grows one rule at a time on two thirds of the labelled
rows, adding the threshold that gains most, prunes it on the last third, and
sets aside what the rule covers.  The result is readable, and becomes one
Spark conditional expression over text statistics.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback.llm.columns import let, run_hashes, words_of
from talkback.session import table_path

#: Labelled documents that rules are learned from, at most: those with the least hash of their id.
LABELLED_ROWS = 20_000
WINDOW = 8
SYMBOLS = "#*$%&|<>"
#: Statistics that rules test, as SQL over the columns of :func:`text_statistics`.
MEASURES = {
    "words": "n_words",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeated_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_word_share": "n_repeat_words / greatest(n_words, 1)",
    "capitals_share": "n_capitals / greatest(word_chars, 1)",
}


def _repeated_words(words: Column) -> Column:
    """Number of words inside runs of WINDOW words that the text holds twice or more."""

    def covered(runs: Column) -> Column:
        places = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(places, lambda p: F.filter(p, lambda x, k: (F.get(p, k - 1)["h"] == x["h"]) | (F.get(p, k + 1)["h"] == x["h"])))
        starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
        steps = let(starts, lambda s: F.transform(s, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - x, F.lit(WINDOW)))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    runs = F.when(F.size(words) > WINDOW, let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: run_hashes(hashes, WINDOW)))
    return let(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (with ``text``) and the statistics of each whole text; a null text has no words.

    n_words; word_chars, code points in words; n_symbols, characters of
    SYMBOLS; n_lines, lines with a word; n_dup_lines, those equal to an
    earlier one; n_repeat_words, words in runs of eight that occur twice or
    more; n_capitals (A-Z).  Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    both = let(words_of(text), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    pair = let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    found = docs.withColumn("_words", both).withColumn("_lines", pair)
    count = lambda kept: F.length(F.regexp_replace(text, kept, ""))
    return found.withColumns(
        {
            "n_words": F.col("_words.n").cast("long"),
            "word_chars": count(r"[\x20\x09-\x0D]+").cast("long"),
            "n_symbols": count(r"[^#*$%&|<>]+").cast("long"),
            "n_lines": F.col("_lines.n").cast("long"),
            "n_dup_lines": (F.col("_lines.n") - F.col("_lines.distinct")).cast("long"),
            "n_repeat_words": F.col("_words.repeated").cast("long"),
            "n_capitals": count("[^A-Z]+").cast("long"),
        }
    ).drop("_words", "_lines")


@dataclass(frozen=True)
class Test:
    """``measure`` > ``threshold``, or <= if not ``above``."""

    measure: str
    above: bool
    threshold: float

    def holds(self, columns: dict[str, np.ndarray]) -> np.ndarray:
        return (columns[self.measure] > self.threshold) == self.above

    def sql(self) -> str:
        return f"{MEASURES[self.measure]} {'>' if self.above else '<='} {self.threshold!r}D"


def learn_rules(columns: dict[str, np.ndarray], bad: np.ndarray, least_precision: float = 0.9, most_rules: int = 12, most_tests: int = 4) -> list[list[Test]]:
    """Rules that pick out the rows of ``bad``, in order; each right at least as often as asked on held-out rows.

    Without enough labelled rows of either kind there are no rules.
    """
    rules: list[list[Test]] = []
    grow = np.arange(len(bad)) % 3 > 0
    left = np.ones(len(bad), bool)
    tests = [Test(m, above, float(t)) for m, x in columns.items() if len(x) for t in np.unique(np.quantile(x, np.linspace(0.005, 0.995, 100))) for above in (True, False)]
    masks = np.array([t.holds(columns) for t in tests]) if tests else np.zeros((0, len(bad)), bool)

    def score(covered: np.ndarray) -> tuple[int, int]:
        return int((covered & bad).sum()), int((covered & ~bad).sum())

    while len(rules) < most_rules:
        rule: list[int] = []
        covered = left & grow
        while len(rule) < most_tests:
            p, n = score(covered)
            if not p or not n:
                break
            hits, misses = (masks & (covered & bad)).sum(axis=1), (masks & (covered & ~bad)).sum(axis=1)
            gain = hits * (np.log2((hits + 1e-9) / (hits + misses + 1e-9) + 1e-12) - np.log2(p / (p + n)))
            best = int(gain.argmax())
            if gain[best] <= 0:
                break
            rule.append(best)
            covered = covered & masks[best]
        held = left & ~grow
        worth = []
        for size in range(1, len(rule) + 1):
            p, n = score(held & masks[rule[:size]].all(axis=0))
            worth.append(((p - n) / (p + n + 1), -size, p, n))
        if not worth:
            break
        _, size, p, n = max(worth)
        if p < 5 or p < least_precision * (p + n):
            break
        rule = rule[:-size]
        rules.append([tests[t] for t in rule])
        left &= ~masks[rule].all(axis=0)
    return rules


def rejected_by(rules: list[list[Test]]) -> Column:
    """Number (from 1) of the first rule that a document meets, else null."""
    verdict = F.lit(None).cast("int")
    for number in range(len(rules), 0, -1):
        verdict = F.when(F.expr(" AND ".join(t.sql() for t in rules[number - 1])), number).otherwise(verdict)
    return verdict


def fitted_rules(docs: DataFrame, labels: DataFrame, most_rows: int = LABELLED_ROWS) -> list[list[Test]]:
    """Rules learned from at most ``most_rows`` documents with a quality label of 0 or 1."""
    chosen = labels.where("quality IN (0, 1) AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    known = text_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))  # most_rows rows
    measures = [F.expr(sql).cast("double").alias(name) for name, sql in MEASURES.items()]
    rows = known.groupBy("doc_id").agg(F.first("quality").alias("quality"), *(F.first(m).alias(name) for m, name in zip(measures, MEASURES))).orderBy(F.xxhash64("doc_id")).collect()
    return learn_rules({name: np.array([r[name] for r in rows]) for name in MEASURES}, np.array([r.quality == 0 for r in rows], bool))


def judged(docs: DataFrame, rules: list[list[Test]]) -> DataFrame:
    """Statistics of each document with base_failed, rule and kept.

    base_failed marks texts under 20 words or with over 30% repeated words;
    they are never kept.  Others are kept unless a rule rejects them.
    """
    failed = F.expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return text_statistics(docs).withColumn("base_failed", failed).withColumn("rule", rejected_by(rules)).withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    docs = spark.read.parquet(table_path(folder, "documents")).select("doc_id", "text")
    rules = fitted_rules(docs, spark.read.parquet(table_path(folder, "labels")))
    return judged(docs, rules).drop("text")


def kept_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns; clashing names are no matter."""
    rules = fitted_rules(docs, labels)
    verdict = judged(docs.select(F.struct(*docs.columns).alias("row"), "text"), rules)
    return verdict.where("kept").select("row.*")
