"""Replacing a table's contents without deleting anything.

Each write goes to a new version folder and then a small marker names it
the latest; readers follow the marker.  A rerun thus replaces what readers
see, a failed write is never visible, and no existing file is removed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from talkback.session import list_dirs, read_marker, write_marker

MARKER = "_LATEST"


def new_version(spark: SparkSession, path: str, prefix: str = "v") -> str:
    """A fresh, unused version folder name under ``path``."""
    taken = set(list_dirs(spark, path))
    while True:
        name = f"{prefix}={uuid.uuid4().hex[:12]}"
        if name not in taken:
            return name


def publish_version(spark: SparkSession, path: str, name: str) -> None:
    """Make version folder ``name`` the one readers see."""
    write_marker(spark, f"{path}/{MARKER}", name)


def latest_version(spark: SparkSession, path: str) -> str | None:
    """Folder name of the published version, or None."""
    text = read_marker(spark, f"{path}/{MARKER}")
    return text.strip() if text else None


def write_version(df: DataFrame, path: str, fmt: str = "parquet", **options) -> str:
    """Write ``df`` as a new version of the table at ``path`` and publish it; returns its folder."""
    spark = df.sparkSession
    name = new_version(spark, path)
    target = f"{path}/{name}"
    df.write.mode("errorifexists").format(fmt).options(**options).save(target)
    publish_version(spark, path, name)
    return target


def read_latest(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """The published version of the table at ``path``, or None."""
    name = latest_version(spark, path)
    if name is None:
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(f"{path}/{name}")
