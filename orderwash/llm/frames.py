"""Small DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwash.session import shared_dir

SPACE = r"[\x20\x09-\x0D]+"


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written once to the cluster's checkpoint folder.

    Later steps read the files, so that nothing above is computed twice and a
    lost executor costs no more than the step that it was working on.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_table(df: DataFrame) -> Iterator[DataFrame]:
    """The same rows as a Parquet table below the checkpoint folder, which is deleted when the block ends."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/scratch-{uuid4().hex}"
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        table = spark._jvm.org.apache.hadoop.fs.Path(path)
        table.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(table, True)


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    parts = F.split(text, SPACE)
    edges = F.when(F.element_at(parts, 1) == "", 1).otherwise(0) + F.when(
        (F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)
    return F.when(text.isNull(), F.lit(0)).otherwise(F.size(parts) - edges).cast("long")
