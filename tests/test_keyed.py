"""Keyed tables: merges in any order, retries, compaction and what a merge touches."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from talkback.sinks.keyed import KeyedTable

SCHEMA = "k STRING, n BIGINT, least BIGINT"


def _totals(rows):
    return rows.groupBy("k").agg(F.sum("n").alias("n"), F.min("least").alias("least"))


def test_merges_add_up_through_compaction(spark, scratch_dir):
    table = KeyedTable(os.path.join(scratch_dir, "t"), ("k",), _totals, buckets=4, most_parts=2)
    assert table.read(spark) is None
    draw, want = random.Random(1), {}
    for batch in range(7):
        rows = [(f"k{draw.randint(0, 9)}", draw.randint(1, 9), batch) for _ in range(6)]
        for _ in range(2):  # the second time is a retry
            table.merge(spark.createDataFrame(rows, SCHEMA), batch)
        for k, n, least in rows:
            total, first = want.get(k, (0, least))
            want[k] = (total + n, first)
    assert {r.k: (r.n, r.least) for r in table.read(spark).collect()} == want
    assert table.merges(spark) == 7
    assert max(len(parts) for parts in table._manifest(spark)["parts"].values()) <= 3


def test_a_merge_touches_only_its_buckets(spark, scratch_dir):
    by_length = KeyedTable(os.path.join(scratch_dir, "t"), ("k",), _totals, bucket=F.length("k"), most_parts=1)
    by_length.merge(spark.createDataFrame([("a", 1, 1), ("bb", 1, 1), ("ccc", 1, 1)], SCHEMA))
    before = by_length._manifest(spark)["parts"]
    assert by_length.merge(spark.createDataFrame([("dd", 1, 1)], SCHEMA)) == ["2"]
    after = by_length._manifest(spark)["parts"]
    assert [before[b] == after[b] for b in "123"] == [True, False, True]
    assert by_length.merge(spark.createDataFrame([], SCHEMA)) == [] and by_length.read(spark).count() == 4


def test_an_unfinished_merge_stays_unseen(spark, scratch_dir):
    table = KeyedTable(os.path.join(scratch_dir, "t"), ("k",), _totals)
    table.merge(spark.createDataFrame([("a", 1, 1)], SCHEMA), 0)
    table._write(spark.createDataFrame([("a", 5, 0)], SCHEMA))  # as if the job had ended before it published
    table.merge(spark.createDataFrame([("a", 5, 0)], SCHEMA), 1)
    assert [tuple(r) for r in table.read(spark).collect()] == [("a", 6, 0)]
