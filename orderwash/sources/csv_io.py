"""CSV sinks and typed CSV scans.

Writers keep surrounding spaces, write nulls as empty fields and empty
strings as ``""``, and readers take a declared schema, so a written report or quarantine reads
back exactly.  Money is written from ``decimal(18,2)``, which never uses
exponent notation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from orderwash.functions.columns import TIMESTAMP_FORMAT, strict_timestamp
from orderwash.sources.csv_records import csv_records

_WRITE_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "escape": '"',
}
_READ_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # Stands for an empty field without quotes, so that a quoted one stays an empty string.
    "nullValue": "\u0000",
    "emptyValue": "",
    "escape": '"',
    "mode": "PERMISSIVE",
}


def _format_times(df: DataFrame, fmt: str) -> DataFrame:
    return df.select([
        F.date_format(F.col(f.name), fmt).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ])


def write_csv(df: DataFrame, path: str, single_file: bool = False, time_format: str = TIMESTAMP_FORMAT) -> None:
    """Write ``df`` as headed CSV, replacing earlier output.

    ``single_file`` funnels the last stage through one task and is meant for
    small reports only; large outputs are written in parallel.  Timestamps
    are written in ``time_format`` so the file can be replayed.
    """
    out = _format_times(df, time_format)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**_WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType, time_format: str = TIMESTAMP_FORMAT,
             check_header: bool = False, line_breaks: bool = False) -> DataFrame:
    """Read headed CSV with a declared schema; fields bind by position.

    Empty fields and numbers that do not parse are null, short rows are
    padded with nulls and extra fields are dropped.  Timestamp columns are
    read as text and parsed strictly with ``time_format``, so a value in any
    other form becomes null.  ``check_header`` makes the read fail when a
    file's header names differ from the schema's.  ``line_breaks`` allows for
    line breaks in quoted text.
    """
    text_schema = _text_schema(schema)
    if line_breaks and not check_header:
        row = F.from_csv("record", text_schema.toDDL(), _READ_OPTIONS)
        df = csv_records(spark, path).select(row.alias("row")).select("row.*")
    else:
        options = {**_READ_OPTIONS, "enforceSchema": "false" if check_header else "true", "multiLine": str(line_breaks).lower()}
        df = spark.read.schema(text_schema).options(**options).csv(path)
    return df.select([
        strict_timestamp(F.col(f.name), time_format).alias(f.name) if isinstance(f.dataType, TimestampType)
        else F.col(f.name)
        for f in schema.fields
    ])


def _text_schema(schema: StructType) -> StructType:
    return StructType([
        StructField(f.name, StringType() if isinstance(f.dataType, TimestampType) else f.dataType, True)
        for f in schema.fields
    ])


def write_quarantine(df: DataFrame, path: str, time_format: str = TIMESTAMP_FORMAT) -> None:
    """Save set-aside rows as headed CSV in parallel, replacing earlier output.

    Times are written in the input pattern, so the files can be read back
    with ``read_csv`` and replayed through cleaning.
    """
    write_csv(df, path, single_file=False, time_format=time_format)
