"""Parquet sources and sinks.

Spark writes through its commit protocol: a rerun in overwrite mode after a
stopped job replaces whatever the stopped job left, so exactly one complete
copy remains.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from disputelens.sources.text import csv_scan


def parquet_scan(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Load a Parquet table, optionally keeping only the named columns."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def parquet_sink(df: DataFrame, path: str, partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as Parquet, replacing earlier output at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def csv_to_parquet(
    spark: SparkSession,
    src: str,
    dst: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    multiline: bool = False,
) -> DataFrame:
    """Convert a delimited table to Parquet with no change to its rows; a malformed row stops it.

    Empty fields are missing values.
    """
    parquet_sink(csv_scan(spark, src, schema, sep, strict=True, multiline=multiline, blank_is_missing=True), dst)
    return spark.read.parquet(dst)
