"""Small tables of documents, made up for the tests."""

from __future__ import annotations

import random

import pytest

WORDS = "time river stone light garden winter paper music silver window morning letter number engine forest harbor".split()


def prose(seed: int, n: int) -> str:
    """``n`` random words, with a line break after every twelfth."""
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randint(0, 99)) + ("\n" if k % 12 == 11 else "") for k in range(n))


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Nulls, empty and very long texts, repeated rows and ids, copies, and a column with a clashing name."""
    long = prose(1, 3000)
    near = prose(2, 200)
    rows = [
        (1, long, "a", 1), (2, near, "a", 2), (3, near.replace("river", "lake", 1), "b", 3), (4, None, None, None), (5, "", "b", 5),
        (6, " \n\t ", "", 6), (7, "one two", "b", 7), (7, "one two", "b", 7), (7, "three", "a", 8), (None, near, "a", 9), (8, long, None, 10),
        (9, "é" * 300 + " 😀", "a", 11), (10, "word " * 500, "c", 12),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int")


@pytest.fixture(scope="module")
def no_documents(odd_documents):
    return odd_documents.where("false")
