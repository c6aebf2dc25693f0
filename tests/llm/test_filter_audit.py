"""The filter audit against a plain run of every order of the filters."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np

from talkback.llm import filter_audit
from tests.llm.conftest import prose


def plain_audit(rows, labels):
    """{(part, order, step): figures} by applying the filters one after the other."""
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", text or "") for i, text, _ in rows}
    fails = {}
    for i, text, _ in rows:
        text, w = text or "", words[i]
        fails[i] = {
            "A": len(w) < 200,
            "B": 100 * len(set(w)) < 50 * len(w),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any((other or "") == text and j < i for j, other, _ in rows),
        }
    out = {}
    for part in {p or "" for _, _, p in rows}:
        own = [i for i, _, p in rows if (p or "") == part]
        total = dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                redundant = sum(fails[i][f] for i in own) - len(gone)
                unique = sum(fails[i][f] and sum(fails[i].values()) == 1 for i in own)
                left = [i for i in left if not fails[i][f]]
                total[f] += len(gone)
                out[part, order, step] = [len(left), len(gone), redundant, unique, sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone), f]
        for key, figures in out.items():
            if key[0] == part:
                figures[6] = total[figures[6]]
    return out


def test_every_order_matches_a_plain_run(spark):
    draw = np.random.RandomState(3)
    texts = [prose(1, 250), prose(2, 250) + " #", "word " * 300, "SHOUT " * 40, prose(3, 20), None, "", "é" * 150 + " AB", "A" * 3 + "é" * 97, prose(5, 199), prose(5, 200), "a b\x0bc " * 100]
    rows = [(i, texts[draw.randint(len(texts))], ["it", "en", None, ""][draw.randint(4)]) for i in range(0, 900, 3)]
    labels = {i: (int(draw.randint(2)), int(draw.randint(2))) for i in range(0, 900, 6)}
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(5)
    marks = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {(r.part, r.filter_order, r.step): list(r)[3:] for r in filter_audit.audit_filters(docs, marks).collect()}
    assert got == plain_audit(rows, labels)


def test_odd_rows_and_empty_tables(spark, odd_documents, no_documents):
    marks = spark.createDataFrame([(1, None, 1), (1, 1, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    rows = filter_audit.audit_filters(odd_documents, marks, "source").collect()
    assert len(rows) == 600 * len({r.part for r in rows}) and {r.part for r in rows} == {"", "a", "b", "c"}
    first = next(r for r in rows if (r.part, r.filter_order, r.step) == ("a", "EABCD", 1))
    assert (first.kept + first.removed, first.removed) == (5, 1)  # the text of the null id comes before that of id 2
    assert filter_audit.audit_filters(no_documents, marks, "source").count() == 0


def test_galloping_finds_the_common_ids():
    draw = np.random.RandomState(0)
    for size, other in [(0, 5), (5, 0), (1, 10_000), (3000, 40), (5000, 5000), (1, 1)]:
        ids, others = (np.unique(draw.randint(0, 12_000, n)) for n in (size, other))
        assert (filter_audit.members(ids, others) == np.isin(ids, others)).all()
