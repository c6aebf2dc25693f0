"""Keyed tables that are brought up to date by small merges.

A table has one row per key.  A merge adds the changed rows as a new part,
cut into buckets by key; reading combines a key's rows from all parts.  Once
a bucket has many parts, the merge that touches it next rewrites it as one.
So the cost of a merge follows the rows changed, not the table.

A manifest lists the parts of every bucket and the last batch merged.  It is
published last, by renaming, so readers see whole merges only and a retried
micro-batch is never merged twice.  Nothing is deleted: replaced parts stay
for readers of older manifests, until a retention policy clears them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkback.session import list_dirs, list_files, publish_file, read_marker, run_only

BUCKET = "bucket"


@dataclass(frozen=True)
class KeyedTable:
    """A table at ``path`` with one row per ``keys``.

    ``combine`` turns rows with equal keys into one, in whatever order they
    came and however they were combined before: a sum, a least value, the row
    with the greatest version.  ``bucket`` cuts the table instead of a hash of
    the keys, from which it must follow; a time keeps old rows out of later merges.
    """

    path: str
    keys: Sequence[str]
    combine: Callable[[DataFrame], DataFrame]
    buckets: int = 16
    most_parts: int = 8
    bucket: Column | None = None

    def _manifest(self, spark: SparkSession) -> dict:
        folder = f"{self.path}/manifests"
        names = list_files(spark, folder)
        if not names:
            return {"merges": 0, "batch": None, "schema": None, "parts": {}}
        return json.loads(read_marker(spark, f"{folder}/{max(names)}"))

    def _rows(self, spark: SparkSession, manifest: dict, buckets: Sequence[str]) -> DataFrame:
        paths = [f"{self.path}/parts/part={part}/{BUCKET}={b}" for b in buckets for part in manifest["parts"][b]]
        schema = T.StructType.fromJson(manifest["schema"])
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    def _write(self, rows: DataFrame) -> tuple[str, list[str]]:
        """Store combined rows as a new part; returns its name and buckets."""
        spark, part = rows.sparkSession, uuid.uuid4().hex
        bucket = F.pmod(F.hash(*self.keys), F.lit(self.buckets)) if self.bucket is None else self.bucket
        rows.withColumn(BUCKET, bucket).hint("rebalance", BUCKET).write.partitionBy(BUCKET).parquet(f"{self.path}/parts/part={part}")
        return part, [name.partition("=")[2] for name in list_dirs(spark, f"{self.path}/parts/part={part}") if name.startswith(f"{BUCKET}=")]

    def merges(self, spark: SparkSession) -> int:
        """How many merges the table has seen."""
        return self._manifest(spark)["merges"]

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The table as of its last merge, or None before the first."""
        manifest = self._manifest(spark)
        return self.combine(self._rows(spark, manifest, list(manifest["parts"]))) if manifest["schema"] else None

    def merge(self, changes: DataFrame, batch: int | None = None) -> list[str]:
        """Combine ``changes`` into the table; returns the buckets that they touch.

        With ``batch``, the number of a stream's micro-batch, changes of a
        batch that was merged before are left out.  One merge runs at a time.
        """
        spark = changes.sparkSession
        manifest = self._manifest(spark)
        if batch is not None and manifest["batch"] is not None and batch <= manifest["batch"]:
            run_only(changes)
            return []
        rows = self.combine(changes)
        part, touched = self._write(rows)
        parts = manifest["parts"]
        for b in touched:
            parts[b] = [*parts.get(b, []), part]
        manifest["schema"] = manifest["schema"] or rows.schema.jsonValue()
        full = [b for b in touched if len(parts[b]) > self.most_parts]
        if full:
            part, _ = self._write(self.combine(self._rows(spark, manifest, full)))
            parts.update({b: [part] for b in full})
        manifest["merges"] += 1
        manifest["batch"] = manifest["batch"] if batch is None else batch
        publish_file(spark, f"{self.path}/manifests/{manifest['merges']:012d}", json.dumps(manifest))
        return touched
