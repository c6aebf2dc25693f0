"""Document likelihoods under a recurrent language model with class-factored output.

P(word | past) = P(class | past) * P(word | class).  A gated recurrent unit
reads the classes so far and predicts the next one; within a class, words
have their add-one share of the training counts, with one place for words
never seen.  A word's class follows from its last three bytes: endings that
occur in like company are clustered.  So every word of any corpus has a
probability, while the recurrent part stays small.

Word counts cover all training documents and stay distributed.  The words
most frequent, of a fixed number, are sent to the tasks; counts of others
are joined.  The recurrent weights are trained by all partitions at once,
each on its own documents, and averaged after each pass.  A pass reads every
token of every training document, in order.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback.llm import gru
from talkback.llm.sketch import Counters, summed_counters
from talkback.llm.words import LOWER, prefix_hashes, span_hashes, text_chunks, word_spans
from talkback.session import materialize, table_path

ENDINGS, CLASSES = 1024, 48
#: Words whose counts are sent to every task: 16 bytes each.
FREQUENT = 1 << 18
#: Tokens, about, that one trainer learns from between two averages.
TRAINER_TOKENS = 1 << 21
#: Stands for the end of a text among word hashes.
END = np.uint64(0xE0D0E0D0E0D0E0D0)


def held_out(doc_id: int | None) -> bool:
    """Whether the model must not learn from this document; a null id is an empty text."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % 7 == 2


def _tokens(column: pa.Array):
    """Per chunk (first row, word hashes, endings, first token of each text and the total); texts close with END."""
    for row, data, offsets in text_chunks(column):
        data = LOWER[data]
        starts, ends, first = word_spans(data, offsets)
        sums = prefix_hashes(data)
        closing = first[1:]
        words = np.insert(span_hashes(sums, starts, ends), closing, END)
        endings = span_hashes(sums, np.maximum(starts, ends - 3), ends) % np.uint64(ENDINGS - 1) + np.uint64(1)
        yield row, words, np.insert(endings.astype(np.int64), closing, 0), first + np.arange(len(first))


def _corpus(docs: DataFrame) -> DataFrame:
    """Rows (word, ending, n) of training counts a task, and rows (endings), one a training document."""

    def run(batches):
        waiting, held = [], 0

        def counted():
            words, at, n = np.unique(np.concatenate([w for w, _ in waiting]), return_index=True, return_counts=True)
            endings = np.concatenate([e for _, e in waiting])[at]
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(n), pa.nulls(len(n), pa.binary())], names)

        names = ["word", "ending", "n", "endings"]
        for batch in batches:
            ids = batch.column(0).to_pylist()
            texts = []
            for row, words, endings, first in _tokens(batch.column(1)):
                learn = np.array([not held_out(i) for i in ids[row : row + len(first) - 1]])
                mask = np.repeat(learn, np.diff(first))
                waiting.append((words[mask], endings[mask]))
                held += int(mask.sum())
                texts += [endings[first[k] : first[k + 1]].astype(np.int16).tobytes() for k in np.flatnonzero(learn)]
            yield pa.RecordBatch.from_arrays([*(pa.nulls(len(texts), t) for t in (pa.int64(), pa.int32(), pa.int64())), pa.array(texts, pa.binary())], names)
            if held > 1 << 20:
                yield counted()
                waiting, held = [], 0
        if held:
            yield counted()

    return docs.mapInArrow(run, "word long, ending int, n long, endings binary")


def _endings(batch: pa.RecordBatch) -> np.ndarray:
    """The endings of all texts of a batch; each text closes with 0, which stands nowhere else."""
    return np.frombuffer(b"".join(batch.column(0).to_pylist()), np.int16).astype(np.int64)


def ending_classes(texts: DataFrame) -> np.ndarray:
    """Class of each ending, by what follows and precedes it; the end of a text is class 0 alone."""

    def run(batches):
        pairs = Counters(ENDINGS * ENDINGS)
        for batch in batches:
            endings = _endings(batch)
            left, right = endings[:-1], endings[1:]
            pairs.add((left * ENDINGS + right)[left > 0].astype(np.uint64))
        for block, counts in pairs.blocks():
            yield pa.RecordBatch.from_arrays([pa.array([block], pa.int32()), pa.array([counts], pa.binary())], ["block", "counts"])

    counts = summed_counters(texts.mapInArrow(run, "block int, counts binary"), ENDINGS * ENDINGS).reshape(ENDINGS, ENDINGS) + 0.0
    company = np.concatenate((counts, counts.T), axis=1)
    mass = company.sum(axis=1)
    expected = np.outer(mass + 1, company.sum(axis=0) + 1) / (company.sum() + 1)
    company = np.log1p(company / expected)
    company *= np.minimum(1, mass / 50)[:, None]
    values, vectors = np.linalg.eigh(company @ company.T)
    points = vectors[:, -16:] * np.sqrt(np.maximum(values[-16:], 0))
    weight = np.sqrt(mass + 1)
    centres = points[np.argsort(-mass)[: CLASSES - 1]]
    for _ in range(20):
        nearest = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        for k in np.unique(nearest):
            centres[k] = np.average(points[nearest == k], axis=0, weights=weight[nearest == k])
    nearest += 1
    nearest[0] = 0
    return nearest


def _trained(texts: DataFrame, tokens: int, classes: np.ndarray, shares: np.ndarray, passes: int) -> dict[str, np.ndarray]:
    """Weights after ``passes`` passes over all ``tokens``, each averaged over all trainers by their tokens."""
    weights = gru.initial_weights(shares)
    texts = materialize(texts.repartition(max(1, round(tokens / TRAINER_TOKENS))))

    for done in range(passes):
        shared = texts.sparkSession.sparkContext.broadcast(weights)

        def run(batches):
            endings = np.concatenate([np.zeros(0, np.int64), *map(_endings, batches)])
            if len(endings):
                first = np.concatenate(([0], np.flatnonzero(endings == 0) + 1))
                flat = gru.pack(gru.train(shared.value, classes[endings], first, rate=0.01 / (1 + done)))
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat.astype(float) * len(endings)), pa.array(np.full(len(flat), len(endings)))], ["at", "value", "tokens"])

        parts = texts.mapInArrow(run, "at long, value double, tokens long").groupBy("at").agg((F.sum("value") / F.sum("tokens")).alias("value"))
        flat = gru.pack(weights).astype(float)
        for at, value in parts.collect():  # a row a weight
            flat[at] = value
        weights = gru.unpack(flat, weights)
    return weights


def document_likelihoods(docs: DataFrame, passes: int = 3) -> DataFrame:
    """Base-10 log-likelihood of every whole text of ``docs`` (doc_id, text), and a unigram baseline.

    Words are lower-cased (A-Z); a text's tokens are its words and one end.
    The model learns from all documents but those :func:`held_out` names.
    base_score is the sum of log10((c + 1) / (N + V + 1)) over the tokens,
    for a token's count c among N training tokens, V of them distinct.  A
    null text is empty and has its end alone.  Repeated rows are scored
    each; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    corpus = materialize(_corpus(docs))
    texts = corpus.where("endings IS NOT NULL").select("endings")
    counts = materialize(corpus.where("endings IS NULL").groupBy("word").agg(F.sum("n").alias("c"), F.first("ending").alias("ending")))
    by_ending = counts.groupBy("ending").agg(F.sum("c").alias("n"), F.count("*").alias("v")).collect()
    classes = ending_classes(texts)
    tokens, distinct = sum(r.n for r in by_ending), sum(r.v for r in by_ending)
    mass = np.ones(CLASSES)  # one place a class for unseen words
    for r in by_ending:
        mass[classes[r.ending]] += r.n + r.v
    weights = _trained(texts, tokens, classes, mass / mass.sum(), passes)

    size = F.floor(8 * F.log2("c"))
    total, least = 0, 1000
    for r in sorted(counts.groupBy(size.alias("size")).count().collect(), key=lambda r: -r["size"]):
        total += r["count"]
        if total > FREQUENT:
            break
        least = r["size"]
    top = counts.where(size >= least).select("word", "c").toArrow()  # FREQUENT rows at most
    known = np.asarray(top.column(0)).view(np.uint64)
    order = np.argsort(known)
    shared = docs.sparkSession.sparkContext.broadcast((weights, classes, np.log10(mass), known[order], np.asarray(top.column(1))[order]))

    def run(batches):
        weights, classes, log_mass, known, known_counts = shared.value
        ticket = TaskContext.get().partitionId() << 40
        names = ["ticket", "doc_id", "held_out", "n_tokens", "n_known", "counts", "classes", "rest"]
        for batch in _gathered(batches):
            kinds, columns = [], []
            for _, words, endings, first in _tokens(batch.column(1)):
                # Only a byte a token stays until all texts of the batch are scored side by side.
                found = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
                hit = known[found] == words if len(known) else np.zeros(len(words), bool)
                logs = np.where(hit, np.log10(known_counts[found] + 1.0) if len(known) else 0, 0)
                kinds.append(classes[endings].astype(np.int8))
                misses = np.concatenate(([0], np.cumsum(~hit)))[first].astype(np.int32)
                rest = pa.ListArray.from_arrays(pa.array(misses), pa.array(words[~hit].view(np.int64)))
                columns.append((np.diff(first), *(np.add.reduceat(x, first[:-1]) for x in (hit.astype(np.int64), logs, log_mass[kinds[-1]])), rest))
            if not columns:
                continue
            n_tokens, n_known, counts, masses = (np.concatenate(parts) for parts in list(zip(*columns))[:4])
            part = gru.log_likelihoods(weights, np.concatenate(kinds), np.concatenate(([0], np.cumsum(n_tokens)))) / np.log(10) - masses
            ids = batch.column(0)
            learnt_not = pa.array([held_out(i) for i in ids.to_pylist()], pa.bool_())
            rest = pa.concat_arrays([c[4] for c in columns])
            yield pa.RecordBatch.from_arrays([pa.array(ticket + np.arange(len(ids))), ids, learnt_not, *map(pa.array, (n_tokens, n_known, counts, part)), rest], names)
            ticket += len(ids)

    schema = "ticket long, doc_id long, held_out boolean, n_tokens long, n_known long, counts double, classes double, rest array<long>"
    scored = materialize(docs.mapInArrow(run, schema))
    rest = scored.select("ticket", F.explode("rest").alias("word")).join(counts.where(size < least).select("word", "c"), "word")
    rest = rest.groupBy("ticket").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("c") + 1)).alias("more_counts"))
    total = F.col("counts") + F.coalesce("more_counts", F.lit(0.0))
    return scored.drop("rest").join(rest, "ticket", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (total - F.col("n_tokens") * F.log10(F.lit(float(tokens + distinct + 1)))).alias("base_score"),
        (total + F.col("classes")).alias("score"),
    )


def _gathered(batches, size: int = 1 << 22):
    """Batches joined up to about ``size`` bytes, so that many texts are scored side by side."""
    waiting, held = [], 0
    for batch in batches:
        waiting.append(batch)
        held += batch.nbytes
        if held >= size:
            yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()
            waiting, held = [], 0
    if waiting:
        yield from pa.Table.from_batches(waiting).combine_chunks().to_batches()


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Model and baseline log-likelihood of every document."""
    return document_likelihoods(spark.read.parquet(table_path(folder, "documents")))
