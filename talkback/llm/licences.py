"""Licence scan: canonical forms of texts and lines, looked up by digest among known notices.

Two spellings of a notice have one canonical form: letters in lower case,
punctuation as spaces, lines of copyright holders removed and equivalent
spellings unified.  Whole texts, their paragraphs and single lines are looked
up.  Known are the complete texts in ``licence_texts``, with and without title
and appendix, the standard headers of files, and notices of one line.
"""

from __future__ import annotations

from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talkback.session import table_path

#: Notices and headers by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("LicenseRef-all-rights-reserved", "All rights reserved."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at'),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License, or (at your option) any later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
]
#: Equivalent spellings, as patterns over lower-case text without punctuation, and the one that stands for them.
SPELLINGS = [
    (r"\blicen[cs](e[ds]?|ing)\b", "licens$1"),
    (r"\b(released|distributed|available|provided|licensed) under\b", "under"),
    (r"\bversion (?=[0-9])|\bv(?=[0-9])", ""),
    (r"\bcreative commons\b", "cc"),
    (r"\battribution\b", "by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bhttps\b", "http"),
    (r"\bcopyright (holder|owner)s?\b", "copyright holder"),
    (r"\b(the )?mit license( mit)? (?=permission is hereby)", ""),
    (r"\ball rights reserved (?=redistribution and use)", ""),
]
#: A line of copyright holders, but not one of a licence's own sentences that begins alike.
HOLDERS = (
    r"(?m)^[^\p{L}\n]*(copyright\b(?!\W*(holders?|owners?|ownership|and|notices?|law|line|disclaimer|the software|permission|on|licen[cs]es?|interest|those|like|patent|also|treaty|statement|if|doctrines|are)\b)"
    r"|\(c\)(?!\W*(you|under)\b)|©).*$"
)


def known_notices() -> list[tuple[str, str]]:
    """NOTICES and the complete licence texts, as (licence, text)."""
    known = list(NOTICES)
    for file in (files("talkback.llm") / "licence_texts").iterdir():
        text = file.read_text("utf-8").strip()
        end = "END OF TERMS AND CONDITIONS"
        terms = text.split(end)[0] + end if end in text else text
        known += [(file.name.removesuffix(".txt"), form) for whole in (text, terms) for form in (whole, whole.split("\n\n", 1)[1])]
    return known


def canonical(text: Column) -> Column:
    """The canonical form of a text; empty for null."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), HOLDERS, " ")
    plain = F.regexp_replace(plain, r"[^\p{L}\p{N}]+", " ")
    for pattern, standard in SPELLINGS:
        plain = F.regexp_replace(plain, pattern, standard)
    return F.trim(F.regexp_replace(plain, " +", " "))


def _may_match(known: DataFrame) -> Callable[[Column], Column]:
    """A cheap test that every text with a canonical form in ``known`` passes.

    The usual notices have a form of "licence", "reserved", "redistribution" or
    "cc", and canonical forms get none of these from texts without them.
    """
    if known.where(~F.col("form").rlike(r"licens|reserved|redistribution|\bcc\b")).isEmpty():
        return lambda text: F.lower(text).rlike(r"licen[cs]|reserved|redistribution|commons|(?<![\p{L}\p{N}])cc(?![\p{L}\p{N}])")
    return lambda text: text.isNotNull()


def licence_matches(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """(doc_id, whole_text, licences, n_lines) of every row of ``docs`` (doc_id, text).

    licences lists the identifiers of ``notices`` (licence, text) found as a
    line or paragraph of the text or as its whole, sorted and distinct;
    whole_text tells the last; n_lines counts the lines found.  Texts without any, or null,
    have an empty list.  Of notices with one canonical form, the first
    identifier counts.  Other columns are ignored.
    """
    known = notices.select("licence", canonical(F.col("text")).alias("form")).where("form <> ''")
    may_match = _may_match(known)
    known = known.groupBy(F.sha2("form", 256).alias("digest")).agg(F.min("licence").alias("licence"), F.max(F.length("form")).alias("length"))
    longest = known.agg(F.max("length")).first()[0] or 0
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row"))
    whole = F.when(F.length("text") > 0, F.col("text"))
    # The whole text has number 0, its lines follow, then its paragraphs of several lines.
    lines = F.split("text", "\n")
    paragraphs = F.filter(F.split("text", r"\n[^\p{L}\p{N}\n]*\n"), lambda p: F.contains(p, F.lit("\n")))
    docs = docs.withColumn("some", may_match(F.col("text")))
    units = F.when(F.col("some"), F.concat(F.array(whole), lines, paragraphs))
    units = docs.select("doc_id", "row", F.when(F.col("some"), F.size(lines)).alias("last_line"), F.posexplode_outer(units).alias("number", "unit"))
    forms = units.withColumn("form", F.when(may_match(F.col("unit")), canonical(F.col("unit")))).select("doc_id", "row", "number", "last_line", F.when(F.length("form").between(1, longest), F.sha2("form", 256)).alias("digest"))
    found = forms.join(known, "digest", "left")
    lines = F.count(F.when(F.col("number").between(1, F.col("last_line")) & F.col("licence").isNotNull(), 1))
    return found.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"),
        F.coalesce(F.bool_or(F.when(F.col("number") == 0, F.col("licence").isNotNull())), F.lit(False)).alias("whole_text"),
        F.array_sort(F.collect_set("licence")).alias("licences"),
        lines.alias("n_lines"),
    ).drop("row")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Known licence notices in every document."""
    notices = spark.createDataFrame(known_notices(), "licence string, text string")
    return licence_matches(spark.read.parquet(table_path(folder, "documents")), notices)
