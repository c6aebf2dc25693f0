"""Alignment of two tokenizers against plain loops over their tokens."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from talkback.llm import token_alignment
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def both():
    byte_level, pieces = token_alignment.vocabulary_files()
    a = tokenizers.Tokenizer.from_file(byte_level)
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=pieces)


def plain_groups(both, text):
    """[(A ids, B ids)] between common ends, or none if a side does not restore the text."""
    a, b = both
    if not text:
        return []
    alphabet = token_alignment.byte_alphabet()
    sides = []
    for ids, raw in (
        (a.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(alphabet[c] for c in a.id_to_token(i))),
        (b.encode(text), lambda i: bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()),
    ):
        if b"".join(map(raw, ids)) != (" " + text).encode():
            return []
        end, ends = 0, {}
        for i in ids:
            end += len(raw(i))
            ends[end] = i
        sides.append(ends)
    groups, start = [], 0
    for cut in sorted(sides[0].keys() & sides[1].keys()):
        groups.append(tuple([i for e, i in side.items() if start < e <= cut] for side in sides))
        start = cut
    return groups


def plain_alignment(both, texts):
    """The figures of each of ``texts`` {doc_id: text}."""
    groups = {d: plain_groups(both, t) for d, t in texts.items()}
    links = {d: Counter((a, b) for g in gs for a in g[0] for b in g[1]) for d, gs in groups.items()}
    docs = Counter(pair for found in links.values() for pair in found)
    most = defaultdict(int)
    for (a, _), n in docs.items():
        most[a] = max(most[a], n)
    out = {}
    for d, gs in groups.items():
        spelt = ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in gs)
        figures = [sum(len(g[0]) for g in gs), sum(len(g[1]) for g in gs), len(gs), links[d].total()]
        figures += [sum(n for p, n in links[d].items() if docs[p] == most[p[0]]), sum(n * docs[p] for p, n in links[d].items())]
        out[d] = (*figures, hashlib.sha256(spelt.encode()).hexdigest() if spelt else "")
    return out


def figures(spark, docs):
    aligned = token_alignment.align_tokens(docs, *token_alignment.vocabulary_files())
    rows = token_alignment.count_alignments(aligned, 32_000).collect()
    digest = lambda spelt: hashlib.sha256(spelt.encode()).hexdigest() if spelt else ""
    return [(r.doc_id, (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, digest(r.groups))) for r in rows]


def mixed_texts():
    draw = random.Random(4)
    texts = {i: "".join(draw.choice(["ab", " the", "'s", "ll", "é", " \n", "\t", "\x85", "³", "1234", "!!", "ß中", "😀", "=", "-----", "  "]) for _ in range(draw.randint(0, 80))) for i in range(150)}
    texts |= {1000 + i: prose(i, 60) for i in range(60)}
    return texts | {2000: "a ▁ b", 2001: "<|endoftext|> <s>", 2002: "=" * 3001, 2003: " " * 7001 + "x", 2004: None, 2005: "", 2006: "\x00", 2007: "-=" * 999 + " " * 77}


@pytest.mark.parametrize("frequent", [1 << 18, 100, 0])
def test_alignment_matches_plain_loops(spark, both, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    texts = mixed_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    assert dict(figures(spark, docs)) == plain_alignment(both, texts)


def test_large_groups_count_repeated_ids_first(both, monkeypatch):
    texts = [t or "" for t in mixed_texts().values()]
    with open(token_alignment.vocabulary_files()[0]) as a, open(token_alignment.vocabulary_files()[1], "rb") as b:
        aligner = token_alignment.Aligner(a.read(), b.read())
    want = aligner.align(texts)
    monkeypatch.setattr(token_alignment, "LARGE_GROUP", 2)
    for one, other in zip(want, aligner.align(texts)):
        assert one[:5] == other[:5] and (one[5] == other[5]).all() and (one[6] == other[6]).all()


def test_common_ends_of_any_intervals():
    draw = np.random.RandomState(2)
    for share in (0.01, 0.3, 0.9):
        ends = np.unique(draw.randint(0, 5000, 1500))
        others = np.unique(np.concatenate((ends[draw.rand(len(ends)) < share], draw.randint(0, 5000, 700), ends[[400, -1]])))
        assert (token_alignment.common_ends(ends, others, np.array([401, len(ends)])) == np.isin(ends, others)).all()


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    rows = figures(spark, odd_documents)
    assert len(rows) == 13 and dict(rows)[4] == (0, 0, 0, 0, 0, 0, "") and dict(rows)[1] == dict(rows)[8]
    assert figures(spark, no_documents) == []
