"""The command-line entry lists jobs and runs one."""

from __future__ import annotations

from orderwash.__main__ import available_jobs, main


def test_lists_every_job(capsys):
    main(["--list"])
    out = capsys.readouterr().out
    assert all(name in out for name in available_jobs())
    assert "clean_and_report" in out and "revenue_by_country" in out


def test_runs_a_job_into_a_folder(spark, small_folder, scratch):
    main(["revenue_by_country", small_folder, "--out", f"{scratch}/out"])
    assert spark.read.parquet(f"{scratch}/out").count() > 0
