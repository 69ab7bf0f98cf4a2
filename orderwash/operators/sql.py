"""Answer a question with SQL text over named DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def run_sql(spark: SparkSession, text: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temporary view under its name and run ``text``.

    The views expand to the DataFrames' own plans, so Catalyst optimises the
    SQL exactly as it would the equivalent DataFrame calls.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(text)
