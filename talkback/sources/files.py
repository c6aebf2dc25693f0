"""Parquet tables and file streams.

A table named ``name`` lives at ``<folder>/<name>.parquet``, either as one
file or as a folder of part files.  A file stream needs a folder, so a
single-file table is streamed from its parent folder with a glob filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkback import schemas
from talkback.session import _fs_path, table_path


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read table ``name`` from ``folder``; with a schema, only its columns are read."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    fmt: str = "parquet",
) -> DataFrame:
    """Stream the files of table ``name`` as they land, with a declared schema."""
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    fs, p = _fs_path(spark, path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return reader.format(fmt).load(path)
    return reader.format(fmt).option("pathGlobFilter", f"{name}.{fmt}").load(folder)


def read_request_stream(
    spark: SparkSession, folder: str, name: str = "ingest_requests", fmt: str = "parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream landed HTTP request events (body fields plus transport metadata)."""
    return read_table_stream(spark, folder, name, schemas.REQUEST_EVENT, max_files_per_trigger, fmt)


def read_line_stream(spark: SparkSession, folder: str, type_tag: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream finished text files one record per line, with a constant ``type``.

    Spark's file source reads whole files once they land, so rotated and
    finished log files are the unit; lines are not parsed or trimmed.
    """
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.text(folder).select(F.col("value").alias("message"), F.input_file_name().alias("path"))
    return lines.withColumn("type", F.lit(type_tag).cast("string"))
