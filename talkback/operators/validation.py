"""How well the sentiment model labels posts that it was not fitted on.

The posts are cut into folds by a checksum of their id, so copies of a post
stay together.  Each fold is predicted by a model fitted on all others,
bucket weights included.  The text is tokenised and hashed once for all
folds: a fold's weights follow from the total document counts less its own.
"""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talkback.operators.features import MIN_DOC_FREQ, NUM_FEATURES, filtered_tokens, hashing_tf, sparse_entries
from talkback.operators.model import LABEL, TEXT, fit_classifier, training_rows
from talkback.session import materialize

#: Models fitted at a time.
PARALLEL = 4

FOLD_COLUMNS = (
    "fold INT, training_rows BIGINT, test_rows BIGINT, true_positives BIGINT, false_positives BIGINT, true_negatives BIGINT, false_negatives BIGINT, "
    "accuracy DOUBLE, precision DOUBLE, recall DOUBLE"
)


def fold_of(post_id: F.Column, folds: int) -> F.Column:
    """The fold of a post: the CRC-32 checksum of its id's UTF-8 bytes, modulo ``folds``."""
    return (F.crc32(F.coalesce(post_id, F.lit("")).cast("binary")) % int(folds)).cast("int")


def hashed_folds(posts: DataFrame, folds: int) -> DataFrame:
    """``(fold, positive, tf)`` of each training row, stored."""
    rows = training_rows(posts).select(fold_of(F.col("id"), folds).alias("fold"), F.col(LABEL), F.col(TEXT))
    return materialize(hashing_tf().transform(filtered_tokens(rows)).select("fold", LABEL, "tf"))


def fold_weights(hashed: DataFrame, min_doc_freq: int = MIN_DOC_FREQ) -> dict[int, np.ndarray]:
    """For each fold, the inverse document frequency of every bucket over the rows of all other folds."""
    rows = dict(hashed.groupBy("fold").count().collect())
    entries = sparse_entries(hashed, "tf", ["fold"]).groupBy("fold", "bucket").count().toPandas()  # at most one row per fold and bucket
    own = {fold: np.bincount(part["bucket"], part["count"], NUM_FEATURES) for fold, part in entries.groupby("fold")}
    total = sum(own.values(), np.zeros(NUM_FEATURES))
    weights = {}
    for fold, n in rows.items():
        docs = total - own.get(fold, 0)
        weights[fold] = np.where(docs >= min_doc_freq, np.log((sum(rows.values()) - n + 1.0) / (docs + 1.0)), 0.0)
    return weights


def fold_outcomes(hashed: DataFrame, penalties: Sequence[float] = (0.0,)) -> list[tuple[float, int, dict]]:
    """(penalty, fold, rows by (prediction, label)) of each fold, predicted by the model of all others."""
    weights = fold_weights(hashed)

    def outcome(job):
        penalty, fold = job
        weighted = ElementwiseProduct(scalingVec=Vectors.dense(weights[fold]), inputCol="tf", outputCol="features").transform(hashed)
        model = fit_classifier(weighted.where(F.col("fold") != fold), reg_param=penalty)
        counts = model.transform(weighted.where(F.col("fold") == fold)).groupBy("prediction", LABEL).count().collect()
        return penalty, fold, {(int(r["prediction"]), r[LABEL]): r["count"] for r in counts}

    tasks = [(float(p), fold) for p in penalties for fold in sorted(weights)]
    with ThreadPool(PARALLEL) as pool:
        return pool.map(inheritable_thread_target(hashed.sparkSession)(outcome), tasks)


def cross_validate(posts: DataFrame, folds: int = 5) -> DataFrame:
    """Per fold with rows, how the model of the other folds labels it; a share without cases is null.

    At least two folds must have rows.
    """
    outcomes = fold_outcomes(hashed_folds(posts, folds))
    total = sum(sum(found.values()) for _, _, found in outcomes)
    rows = []
    for _, fold, found in outcomes:
        tp, fp, tn, fn = (found.get(k, 0) for k in ((1, 1), (1, 0), (0, 0), (0, 1)))
        n = tp + fp + tn + fn
        rows.append((fold, total - n, n, tp, fp, tn, fn, (tp + tn) / n, tp / (tp + fp) if tp + fp else None, tp / (tp + fn) if tp + fn else None))
    return posts.sparkSession.createDataFrame(rows, FOLD_COLUMNS)


def penalty_accuracies(posts: DataFrame, penalties: Sequence[float], folds: int = 5) -> list[tuple[float, float, bool]]:
    """(penalty, accuracy over all folds, whether it is chosen): the most accurate one, of equals the greatest."""
    correct, rows = dict.fromkeys(map(float, penalties), 0), dict.fromkeys(map(float, penalties), 0)
    for penalty, _, found in fold_outcomes(hashed_folds(posts, folds), list(rows)):
        correct[penalty] += sum(n for (prediction, label), n in found.items() if prediction == label)
        rows[penalty] += sum(found.values())
    best = max(correct, key=lambda p: (correct[p], p))
    return [(p, correct[p] / rows[p], p == best) for p in rows]
