"""Operators that compare documents with each other, against plain versions."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np

from talkback.llm import gru, language_model, line_dedup, mixing, ngram_join, substring_dedup
from tests.llm.conftest import prose


def _grams(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_classes_are_those_of_all_pairs(spark):
    draw, texts = random.Random(4), []
    for seed in range(8):
        words = prose(seed, 80).split()
        for _ in range(12):
            words = [w if draw.random() > 0.01 else "x" + w for w in words]  # each copy drifts from the one before
            texts.append(" ".join(words))
    rows = list(enumerate(texts))
    least = list(range(len(rows)))
    sets = [_grams(t) for t in texts]
    for _ in rows:
        for a in range(len(rows)):
            for b in range(a):
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    got = {r.doc_id: r.component_id for r in ngram_join.ngram_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(enumerate(least))


def test_joins_take_odd_rows(odd_documents, no_documents):
    rows = ngram_join.ngram_classes(odd_documents).collect()
    assert len(rows) == 13 and {(r.doc_id, r.component_id) for r in rows if r.doc_id in (2, 3, 4, 8)} == {(2, 2), (3, 2), (4, 4), (8, 1)}
    assert ngram_join.first_of_each_class(odd_documents).columns == odd_documents.columns
    assert ngram_join.ngram_classes(no_documents).count() == 0


def test_a_passage_in_the_same_documents_is_one_key(spark):
    rows = [(doc, [*range(1, 60), 100 + doc]) for doc in (1, 2, 3)] + [(4, [70, 71]), (5, [70, 72]), (5, [70, 73]), (6, [74]), (6, [74])]
    met = ngram_join._met_postings(spark.createDataFrame(rows, "doc_id long, keys array<long>")).collect()
    assert sorted(map(tuple, met)) == [(1, 1, 1), (1, 2, 1), (1, 3, 1), (70, 4, 4), (70, 5, 4), (70, 5, 4)]


def test_lines_similar_to_an_earlier_one_go(spark, odd_documents, no_documents):
    first = " ".join(prose(1, 40).split())
    texts = [f"{first}\nshort line\nkept", f"short line\n{first.upper()}  \nnew words stand in this line", f"{first} more\n{' '.join(prose(9, 40).split())}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "new words stand in this line", 2: texts[2].split("\n")[1]}
    odd = line_dedup.without_repeated_lines(odd_documents)
    assert odd.columns == odd_documents.columns and odd.count() == 13 and odd.where("doc_id = 4 AND text IS NULL").count() == 1
    assert line_dedup.without_repeated_lines(no_documents).count() == 0


def test_repeated_strings_match_a_plain_search(spark, odd_documents, no_documents):
    draw = random.Random(3)
    parts = ["".join(draw.choice("abé ") for _ in range(draw.randint(90, 300))) for _ in range(8)]
    rows = [(i, "".join(draw.choice(parts)[draw.randint(0, 40) :] for _ in range(draw.randint(0, 4)))) for i in range(60)]
    rows += [(70, "a" * 99), (71, "a" * 100), (72, "a" * 300), (73, "xyz " * 70 + "q" + "xyz " * 70)]
    seen, want = set(), {}
    for i, text in rows:
        data = text.encode()
        covered = bytearray(len(data))
        for p in range(len(data) - 99):
            if data[p : p + 100] in seen:
                covered[p : p + 100] = b"\1" * 100
            seen.add(data[p : p + 100])
        want[i] = bytes(b for b, c in zip(data, covered) if not c)
    got = {r.doc_id: bytes(r.kept) for r in substring_dedup.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == want
    assert substring_dedup.without_repeats(odd_documents).count() == 13
    assert substring_dedup.without_repeats(no_documents).count() == 0


def test_mixture_keeps_all_documents_and_the_limit(spark, odd_documents, no_documents):
    rows = [(i, prose(i, 20), "large" if i < 900 else "small") for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    passes = {r["source"]: r["count"] for r in mixing.mixed(docs, repeats=2.5).groupBy("source").count().collect()}
    assert passes["large"] == 900 and 245 <= passes["small"] <= 250
    even = mixing.mixed(docs, entropy=0.69314).groupBy("source").count().collect()
    assert abs(even[0]["count"] - even[1]["count"]) < 30
    assert {r.doc_id for r in mixing.in_mixed_order(odd_documents).collect()} == {None, *range(1, 11)}
    assert mixing.mixed(no_documents).count() == 0


def test_model_beats_unigrams_on_held_out_texts(spark, odd_documents, no_documents):
    draw = random.Random(2)
    tongues = [["kara", "molu", "tiso", "kalu", "moso"], ["shend", "grork", "plend", "shork", "grond"]]
    rows = [(i, " ".join(draw.choice(tongues[i % 2]) for _ in range(60))) for i in range(400)]
    scored = language_model.document_likelihoods(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    assert len(scored) > 20 and sum(r.score for r in scored) > 0.8 * sum(r.base_score for r in scored)
    assert language_model.document_likelihoods(odd_documents).count() == 13
    assert language_model.document_likelihoods(no_documents).count() == 0


def test_model_learns_from_all_of_a_few_long_texts(spark):
    draw = random.Random(5)
    tongues = [["kara", "molu", "tiso", "kalu", "moso"], ["shend", "grork", "plend", "shork", "grond"]]
    rows = [(i, " ".join(draw.choice(tongues[i % 2]) for _ in range(4000))) for i in range(40)]
    scored = language_model.document_likelihoods(spark.createDataFrame(rows, "doc_id long, text string")).where("held_out").collect()
    assert scored and sum(r.score for r in scored) > 0.75 * sum(r.base_score for r in scored)


def test_scoring_a_batch_takes_little_memory_beside_it():
    draw = np.random.RandomState(3)
    first = np.arange(0, 2_000_001, 200)
    classes = draw.randint(1, 48, first[-1]).astype(np.int8)
    tracemalloc.start()
    found = gru.log_likelihoods(gru.initial_weights(np.full(48, 1 / 48)), classes, first)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(found) == 10_000 and peak < 24 * len(classes)


def test_links_are_those_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(ngram_join, "TILE", 16)
    texts = []
    for i in range(50):
        words = prose(1, 200).split()
        words[4 * i % 200] = words[7 * i % 200] = "other"
        texts.append(" ".join(words))
    texts += [texts[3], texts[3], prose(2, 200), prose(2, 200), prose(3, 50)]
    sets = [_grams(t) for t in texts]
    want = [sum(100 * len(a & b) >= 80 * len(a | b) for b in sets) - 1 for a in sets]
    got = {r.doc_id: r.n_links for r in ngram_join.ngram_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got == dict(enumerate(want)) and want[0] > 40


def test_short_lines_go_only_when_equal_and_blank_ones_stay(spark):
    texts = ["All rights reserved.\n\none two three four", "a\n\nall  rights reserved.\none two three five\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {0: texts[0], 1: "a\n\none two three five\n"}


def test_removed_lines_are_those_like_any_earlier_line(spark):
    draw, texts = random.Random(6), []
    for seed in range(12):
        words = prose(seed, 90).split()
        lines = []
        for _ in range(8):
            words = [w if draw.random() > 0.012 else "x" + w for w in words]  # each copy drifts from the one before
            lines.append(" ".join(words[: draw.choice((90, 85, 60, 5, 4))]))
        texts.append("\n".join(lines))
    places = [(doc, k, _grams(line)) for doc, text in enumerate(texts) for k, line in enumerate(text.split("\n"))]
    want = {doc: [] for doc in range(len(texts))}
    for at, (doc, k, x) in enumerate(places):
        if any(100 * len(x & y) >= 80 * len(x | y) for _, _, y in places[:at]):
            want[doc].append(k)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc.id: r.lines for r in line_dedup.repeated_lines(line_dedup._keyed(docs)).collect()}
    assert got == {doc: lines for doc, lines in want.items() if lines} and 20 < sum(map(len, want.values())) < 90
