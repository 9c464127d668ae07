"""The command line runs a job over a table folder and writes its result."""

from __future__ import annotations

from talentflow.__main__ import job_names, main


def test_cli_lists_and_runs_a_job(spark, small_folder, tmp_path):
    assert "time_to_hire_per_department" in job_names()
    out = str(tmp_path / "open_jobs")
    main(["query", "open_jobs_count", "--tables", small_folder, "--out", out])
    assert spark.read.parquet(out).columns == ["open_jobs"]


def test_cli_lists_lake_tables(spark, tmp_path, capsys):
    from talentflow.sources.lake import Lake
    lake = Lake(spark, str(tmp_path / "lake"))
    lake.overwrite(spark.range(4), "silver", "t")
    main(["tables", "--lake", lake.root])
    out = capsys.readouterr().out
    assert "|silver|t " in out and "|4 " in out
