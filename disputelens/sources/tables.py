"""Load the domain tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from disputelens.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema.

    Columns are selected by name, so an extra stored column (such as a
    left-over index column) never reaches a query.
    """
    schema = TABLE_SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*schema.fieldNames())


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables of one folder, in the order named."""
    return [read_table(spark, data_dir, name) for name in names]
