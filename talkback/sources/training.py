"""The labelled training corpus.

The CSV has a header and nine columns that bind by position, whatever the
header says.  Bad integers and short rows give nulls rather than failures;
:func:`talkback.operators.model.rejected_training_rows` lists such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talkback import schemas


def read_training_csv(spark: SparkSession, path: str, escape: str = '"', multi_line: bool = True, sep: str = ",") -> DataFrame:
    """Read the labelled CSV with the nine-column schema.

    ``escape='"'`` reads doubled quotes inside quoted text (RFC 4180);
    ``multi_line`` lets quoted text span lines.
    """
    return (
        spark.read.schema(schemas.TRAINING_POST)
        .option("header", True)
        .option("sep", sep)
        .option("escape", escape)
        .option("multiLine", multi_line)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_training_posts(spark: SparkSession, path: str) -> DataFrame:
    """Read the labelled corpus stored as Parquet."""
    return spark.read.schema(schemas.TRAINING_POST).parquet(path)
