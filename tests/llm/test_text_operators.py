"""Byte-level BPE, fingerprints, quality rules, licences and personal data."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
import tiktoken

from talkback.llm import byte_bpe, imatch, licences, personal_data, quality_rules
from tests.llm.conftest import prose


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_encoder_agrees_with_tiktoken(ranks_path):
    ranks = byte_bpe.read_ranks(ranks_path)
    ours = byte_bpe.Encoder(ranks)
    theirs = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    texts = ["".join(draw.choice("ab the'sllé \n\t\x1c\x85³½1234!!ß中😀́") for _ in range(draw.randint(0, 60))) for _ in range(500)]
    texts += ["ab" * 20_000, "!" * 20_000, "<|endoftext|>"]
    for text, ids in zip(texts, ours.encode(texts)):
        assert ids.tolist() == theirs.encode_ordinary(text)


def test_tokens_decode_to_the_text(odd_documents, no_documents, ranks_path):
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(odd_documents, ranks_path), ranks_path).collect()
    assert len(rows) == 13 and all(r.decoded.decode("utf-8") == (r.text or "") for r in rows)
    assert byte_bpe.encode_texts(no_documents, ranks_path).count() == 0


def test_fingerprints_stand_edits_and_tell_texts_apart(spark, odd_documents, no_documents):
    docs = spark.createDataFrame([(i, prose(i, 300)) for i in range(60)], "doc_id long, text string")
    rows = imatch.edited_fingerprints(docs, band=(0.0, 1.0)).collect()
    assert np.mean([r.near_edited for r in rows]) > 0.3 > 0.1 > np.mean([r.near_next for r in rows]) - 0.1
    odd = imatch.edited_fingerprints(odd_documents).collect()
    assert len(odd) == 13 and len({r.fingerprint for r in odd if r.doc_id in (1, 8)}) == 1
    assert imatch.edited_fingerprints(no_documents).count() == 0


def test_rules_find_a_planted_conjunction():
    draw = np.random.RandomState(0)
    columns = {"words": draw.rand(3000) * 100, "symbols_per_word": draw.rand(3000)}
    bad = (columns["words"] < 30) & (columns["symbols_per_word"] > 0.6)
    rules = quality_rules.learn_rules(columns, bad)
    found = np.zeros(3000, bool)
    for rule in rules:
        found |= np.all([t.holds(columns) for t in rule], axis=0)
    assert (found == bad).mean() > 0.97
    assert quality_rules.learn_rules({"words": np.zeros(0)}, np.zeros(0, bool)) == []


def test_statistics_match_a_plain_count(odd_documents, no_documents, spark):
    for r in quality_rules.judged(odd_documents, []).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(i, i + 8)} if len(words) < 600 else set()
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    labels = spark.createDataFrame([(1, 1, 0), (None, 0, 0), (2, None, 0)], "doc_id long, quality int, toxic int")
    kept = quality_rules.kept_documents(odd_documents, labels)
    assert kept.columns == odd_documents.columns and {r.doc_id for r in kept.collect()} == {None, 1, 2, 3, 8}
    assert quality_rules.kept_documents(no_documents, labels).count() == 0


def test_licences_by_canonical_form(spark, odd_documents):
    notices = spark.createDataFrame(licences.NOTICES, "licence string, text string")
    texts = ["Some text.\nLICENSED under the Apache Licence, version 2.0", "Copyright 2020 A. Person\nReleased under the MIT license", "licensed", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.licences, r.whole_text, r.n_lines) for r in licences.licence_matches(docs, notices).collect()}
    assert got == {0: (["Apache-2.0"], False, 1), 1: (["MIT"], True, 1), 2: ([], False, 0), 3: ([], False, 0)}
    assert licences.licence_matches(odd_documents, notices).count() == 13


def plain_spans(text):
    """Pattern matches (start, kind, end) of a text; digits and parts are checked afterwards."""
    digits = lambda value: re.sub("[^0-9]", "", value)
    luhn = lambda number: sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(number))) % 10 == 0
    kinds = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    ]
    return sorted((m.start(), k, m.end()) for k, (pattern, valid) in enumerate(kinds) for m in re.finditer(pattern, text) if valid(m[0]))


def test_counts_and_places_of_personal_data_match_plain_patterns(spark, scratch_dir):
    # Invented addresses and numbers, whole and broken.
    draw = random.Random(8)
    parts = ["ann@mail.example", "a.b+c@x-y.z.org", "@", "10.0.0.1", "999.1.1.1", "1.2.3.4.5", "4111 1111 1111 1111", "4111-1111-1111-1112", "+1 (375) 555-4393", "+12", "12 ", "é😀", "word", "\n", "-", "."]
    texts = {i: "".join(draw.choice(parts) + draw.choice(["", " ", " "]) for _ in range(draw.randint(0, 12))) for i in range(400)}
    texts[400] = None
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    rows = personal_data.personal_data_spans(spark, scratch_dir).collect()
    assert len(rows) == len(texts)
    for r in rows:
        spans = plain_spans(texts[r.doc_id] or "")
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s[1] == k for s in spans) for k in range(4)]
        assert r.base_sha256 == hashlib.sha256(",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in spans).encode()).hexdigest()


def test_terms_that_reveal_an_address_are_found(spark, odd_documents, no_documents):
    # Invented people and addresses.
    signed = [(i, f"{prose(i, 20)}\n{prose(100 + i, 3)} Quorra quorra@mail.example"[:2000]) for i in range(12)]
    plain = [(50 + i, prose(500 + i, 60) + " 10.0.0.1 or +1 (375) 555-4393 or 4111 1111 1111 1111") for i in range(3)]
    found = personal_data.find_personal_data(spark.createDataFrame(signed + plain, "doc_id long, text string"))
    rows = {r.doc_id: r for r in personal_data.sanitised(found).collect()}
    assert all([s.value for s in rows[i].terms] == ["quorra"] for i in range(12))
    assert all("uorra" not in rows[i].clean_text and rows[i].clean_text.endswith(" <email>") for i in range(12))
    assert [s.kind for s in rows[50].base] == [1, 3, 2] and not rows[50].terms
    assert personal_data.find_personal_data(odd_documents).count() == 13
    assert personal_data.find_personal_data(no_documents).count() == 0


def test_terms_of_one_repeated_signature_are_found_everywhere(spark):
    # An invented person and address.
    signature = "Quorra quorra@mail.example"
    rows = [(i, f"{prose(i, 60)}\n{signature}") for i in range(8)] + [(8, f"{prose(8, 60)}\nquorra wrote this\n{signature}"), (9, prose(9, 60) + " Quorra")]
    rows += [(10 + i, prose(10 + i, 60)) for i in range(40)]
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    rows = {r.doc_id: r for r in personal_data.sanitised(found).collect()}
    assert [len(rows[i].terms) for i in range(11)] == [1] * 8 + [2, 1, 0]
    assert not any("uorra" in r.clean_text for r in rows.values())


def test_complete_licences_and_file_headers_are_known(spark):
    texts = dict(licences.known_notices()[len(licences.NOTICES) :: 4])
    assert {"MIT", "BSD-3-Clause", "Apache-2.0", "GPL-3.0"} <= set(texts)
    rewrapped = " ".join(texts["BSD-3-Clause"].split("\n\n", 2)[2].split()).replace("COPYRIGHT HOLDERS", "\nCOPYRIGHT HOLDERS")
    header = '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file except'
    gpl = "# A tool.\n#\n# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n#\nimport os"
    rows = [*texts.values(), "Copyright (c) 2020, A. Person\nAll rights reserved.\n\n" + rewrapped, header, gpl]
    want = [*(([name], True) for name in texts), (["BSD-3-Clause", "LicenseRef-all-rights-reserved"], True), (["Apache-2.0"], False), (["GPL-3.0"], False)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = licences.licence_matches(docs, spark.createDataFrame(licences.known_notices(), "licence string, text string"))
    got = {r.doc_id: (r.licences, r.whole_text) for r in found.collect()}
    assert got == dict(enumerate(want))
