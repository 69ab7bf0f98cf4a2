"""The operators applied to a folder of Parquet tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwash.llm import (decontamination, divergence, exact_dedup, language, mixing, passages, personal_data, pieces, quality,
                           sharding, simhash, suffix_dedup)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold at least 80% of a benchmark item, with the item."""
    return decontamination.contained_items(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's place in 40 shards; where it would go with one more."""
    rows = sharding.shard_documents(_table(spark, folder, "documents"), shards=40)
    return rows.selectExpr("doc_id", "size", "text_crc32", "'key' AS law", "shard", "slot", "grown_shard", "region", "rack")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes in which no source is repeated more than three times."""
    return mixing.mix(_table(spark, folder, "documents"), max_epochs=3)


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts; the latest document of each stays."""
    return exact_dedup.exact_copies(_table(spark, folder, "documents"), keep="largest")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over four words differ in at most four bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), words=4, distance=4)


def accepted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that are neither junk nor toxic by their text and their site, with the scores that decide."""
    scores = quality.score_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return scores.where("accepted")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from three quarters of them by a hash of the id; the rest are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    found = language.identify_languages(_table(spark, folder, "documents"), learn_from=~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the settled spans, and all spans."""
    found = personal_data.find_personal_data(_table(spark, folder, "documents"))
    counts = [personal_data.count_of(F.col("base"), kind).alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(personal_data.as_text(F.col("base")), 256).alias("base_sha256"),
                        personal_data.as_text(F.col("spans")).alias("spans"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the bytes of 50-byte strings that an earlier document holds, as counts and a digest."""
    clean = suffix_dedup.remove_repeats(_table(spark, folder, "documents"), length=50)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["start"])
    return clean.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document holds nearly word for word."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def tokenized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document as ids of the tokenizer in TOKENIZER_DIR and decoded again, as counts and digests."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    found = pieces.decode(pieces.encode(_table(spark, folder, "documents"), model), model)
    return found.select("doc_id", F.expr("length(tokens) div 4").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def diverging_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other in their words, and the words that set each apart."""
    return divergence.source_divergence(_table(spark, folder, "documents"), least_docs=30, top_terms=50)
