"""From raw documents to a sharded training corpus, in five stages.

``run`` applies the stages one after another.  Each takes the documents that the
one before it kept, and its result is written before the next one starts.  A run that
was stopped goes on after its last finished stage if it is given the same output folder.  Rows with the same id are one document: they stay or go together.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.llm import decontamination, mixing, quality, sharding, simhash
from orderwash.session import shared_dir


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose id is not in ``dropped``; those without an id stay."""
    return docs.join(dropped.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_bad(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop junk and toxic documents."""
    scores = quality.score_documents(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _without(docs, scores.where("not accepted"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    return _without(docs, simhash.near_duplicates(docs, words=4, distance=4).where("doc_id != component_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return _without(docs, decontamination.contained_items(docs, spark.read.parquet(f"{folder}/benchmark.parquet")))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents so that the sources meet their target weights."""
    # One row for each id, so that rows which repeat an id don't multiply each other.
    copies = (mixing.mix(docs, max_epochs=3, cut=False).groupBy(F.col("doc_id").alias("_id"))
              .agg(F.max("copies").cast("int").alias("_copies")).where("_copies > 0"))
    return (docs.join(copies, F.col("doc_id").eqNullSafe(F.col("_id")))
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(docs.columns))


def shard(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the region, rack and shard that each document goes to."""
    return sharding.place(docs, "doc_id", sharding.layout(40))


STAGES = [("quality classifier", drop_bad), ("near copies", drop_near_copies), ("benchmark leaks", drop_leaks),
          ("source mix", mix_sources), ("sharding", shard)]


def _finished(spark: SparkSession, out: str) -> dict[int, str]:
    """Where the results of finished stages are, by the stage's number."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(out).getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    found = [entry.getPath() for entry in files.listStatus(path(out))] if files.exists(path(out)) else []
    return {int(p.getName().split("-")[0]): p.toString() for p in found
            if p.getName().split("-")[0].isdigit() and files.exists(path(p, "_SUCCESS"))}


def _delete(spark: SparkSession, written: str) -> None:
    path = spark._jvm.org.apache.hadoop.fs.Path(written)
    path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def run(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All stages over the documents in ``folder``.

    Results are written to ``out``, or to a new folder below the checkpoint folder.  If ``out`` has results of a run that was
    stopped, its finished stages aren't repeated.  A stage's result is deleted once the next one is written, unless an earlier run wrote it.
    """
    out = out or f"{shared_dir(spark)}/corpus-{uuid4().hex}"
    finished, written = _finished(spark, out), None
    last = max(finished, default=-1)
    docs = spark.read.parquet(finished.get(last, f"{folder}/documents.parquet"))
    for n, (_, stage) in list(enumerate(STAGES))[last + 1:]:
        before, written = written, f"{out}/{n}-{uuid4().hex}"
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
        if before:
            _delete(spark, before)
    return docs
