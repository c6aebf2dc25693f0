"""Result tables partitioned by micro-batch, written so that retries replace.

Writing a batch overwrites only that batch's partition (dynamic partition
overwrite), so a retried or replayed batch never adds rows twice, and an
empty batch writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talkback.session import path_exists


def ensure_result_table(spark: SparkSession, path: str, schema: T.StructType, partition: str = "batch_id", name: str | None = None) -> bool:
    """Create the table folder (and catalog entry, with ``name``) if absent; True when created."""
    created = False
    if not path_exists(spark, path):
        spark.createDataFrame([], schema).write.mode("ignore").partitionBy(partition).parquet(path)
        created = True
    if name:
        ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet PARTITIONED BY ({partition}) LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")  # those written before this catalog knew the table
    return created


def write_partition(df: DataFrame, path: str, column: str, value, fmt: str = "parquet", name: str | None = None) -> None:
    """Replace partition ``column=value`` of the table at ``path`` with ``df``.

    With ``name``, the partition is also registered with that catalog table.

    Only that partition's folder is rewritten (dynamic partition overwrite):
    this is how a retried micro-batch replaces its own earlier attempt.
    """
    (
        df.withColumn(column, F.lit(value))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .format(fmt)
        .save(path)
    )
    if name:
        literal = f"'{value}'" if isinstance(value, str) else value
        df.sparkSession.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS PARTITION ({column}={literal})")
        df.sparkSession.catalog.refreshTable(name)


def write_documents(df: DataFrame, batch_id: int, target: str, name: str | None = None) -> None:
    """Store one micro-batch of result rows in the result table at ``target`` (partition ``batch_id``)."""
    write_partition(df, target, "batch_id", int(batch_id), name=name)


def read_result_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a result table with its declared schema (partition column included)."""
    return spark.read.schema(schema).parquet(path)
