"""The corpus pipeline over small real tables, and its mix over odd rows."""

from __future__ import annotations

import os

import pytest

import corpus_pipeline
from orderwash.llm import decontamination


def test_pipeline_keeps_columns_and_leaves_no_leaks(spark, small_folder):
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    out = corpus_pipeline.run(spark, small_folder)
    assert out.columns == [*docs.columns, "region", "rack", "shard"]
    rows = out.collect()
    assert rows and {r.shard for r in rows} <= set(range(40))
    assert decontamination.contained_items(out, spark.read.parquet(f"{small_folder}/benchmark.parquet")).count() == 0


def test_mixing_keeps_rows_without_id_and_does_not_multiply_repeats(spark, small_folder):
    rows = [(7, "one two three", "en", "a", 13)] * 3 + [(None, "four five six", "en", "a", 13)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert sorted(map(str, corpus_pipeline.mix_sources(spark, docs, small_folder).collect())) == sorted(map(str, docs.collect()))
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), small_folder).count() == 0


def test_a_stopped_run_goes_on_after_its_last_finished_stage(spark, small_folder, scratch, monkeypatch):
    ran = []

    def stage(name, stops=False):
        def run(spark, docs, folder):
            ran.append(name)
            if stops and ran.count(name) == 1:
                raise RuntimeError("stopped")
            return docs.where(f"doc_id % 7 != {len(name)}")
        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [stage("a"), stage("bb"), stage("ccc", stops=True), stage("dddd")])
    with pytest.raises(RuntimeError, match="stopped"):
        corpus_pipeline.run(spark, small_folder, f"{scratch}/out")
    got = corpus_pipeline.run(spark, small_folder, f"{scratch}/out")
    assert ran == ["a", "bb", "ccc", "ccc", "dddd"]
    docs = spark.read.parquet(f"{small_folder}/documents.parquet")
    assert got.count() == docs.where("doc_id % 7 not in (1, 2, 3, 4)").count() > 0
    # Of the first run its last result is left, of the second the final one.
    assert sorted(name[0] for name in os.listdir(f"{scratch}/out")) == ["1", "3"]
