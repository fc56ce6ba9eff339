"""Delimited text sources and sinks.

Missing values are written and read as ``NA``; doubled quotes escape a quote
inside a quoted field. Bare CR, LF and CRLF record ends all read correctly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


#: Holds the text of a row that doesn't fit the header, while a strict read checks for one.
MALFORMED = "_malformed_row"


def csv_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    sep: str = ",",
    strict: bool = False,
    multiline: bool = False,
    blank_is_missing: bool = False,
) -> DataFrame:
    """Read delimited text with a header row and ``NA`` as missing.

    With ``schema`` the columns are matched by header name and cast, so a file
    whose columns come in another order, or with extra columns, reads right.
    Without one, types are inferred in a read of their own. ``strict`` stops
    whatever job reads a row with more or fewer fields than the header, or a
    file whose header differs from the others', even if the job needs few of the columns.
    ``multiline`` allows quoted fields that span lines (each file is then
    read by one task). With ``blank_is_missing``, text fields that are empty
    count as missing even in quotes; other types always take them so.
    """
    reader = (
        spark.read.option("header", True)
        .option("sep", sep)
        .option("nullValue", "NA")
        .option("escape", '"')
        .option("multiLine", multiline)
    )
    found = (reader if schema else reader.option("inferSchema", True)).csv(path)
    rows = found
    if strict:
        checked = T.StructType([*found.schema, T.StructField(MALFORMED, T.StringType())])
        rows = (
            reader.schema(checked)
            .option("columnNameOfCorruptRecord", MALFORMED)
            .option("columnPruning", False)
            .option("enforceSchema", False)
            .csv(path)
        )
        # the first column keeps Spark from reading the check alone, which it doesn't allow
        first = F.coalesce(F.col(f"`{found.columns[0]}`").cast("string"), F.lit(""))
        message = F.concat(F.lit(f"malformed row in {path}, with first field "), first, F.lit(": "), F.col(MALFORMED))
        fits = F.when(F.col(MALFORMED).isNull(), True).otherwise(F.raise_error(message).cast("boolean"))
        rows = rows.where(fits).drop(MALFORMED)
    if schema is None:
        return rows
    missing = [f.name for f in schema.fields if f.name not in rows.columns]
    if missing:
        raise ValueError(f"columns missing from {path}: {missing}")

    def typed(field: T.StructField) -> Column:
        text = rows[field.name]
        if blank_is_missing or field.dataType != T.StringType():
            text = F.nullif(text, F.lit(""))
        return text.cast(field.dataType).alias(field.name)

    return rows.select(*map(typed, schema.fields))


def csv_scan_delimited(spark: SparkSession, uri: str, sep: str = ",", multiline: bool = False) -> DataFrame:
    """Read a delimited table from any filesystem URI Spark can list; a malformed row stops the job that reads it."""
    return csv_scan(spark, uri, sep=sep, strict=True, multiline=multiline)


def csv_sink(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write ``df`` as delimited text with a header and ``NA`` for missing, replacing earlier output.

    ``rows_per_file`` bounds the files, since a multi-line reader gives each file to one task.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("maxRecordsPerFile", rows_per_file)
        .option("nullValue", "NA")
        .option("emptyValue", '""')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
