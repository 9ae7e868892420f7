"""The command-line runner lists jobs and runs one into an output folder."""

from __future__ import annotations

from tallyho.__main__ import jobs, main
from tallyho.plans import survey


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ["crosstab_report", "reports_by_area", "tidy_cube_export", "coded_rows", "code_comments", "stream_survey_freq"]:
        assert f"{name}:" in out
    assert len(jobs()) >= 80


def test_run_writes_the_result(spark, small_dir, scratch_dir):
    out = f"{scratch_dir}/freq"
    assert main(["run", "freq_table", "--data-dir", small_dir, "--out", out]) == 0
    got = sorted(tuple(r) for r in spark.read.parquet(out).collect())
    assert got == sorted(tuple(r) for r in survey.freq_table(spark, small_dir).collect())
    assert main(["run", "no_such_job", "--data-dir", small_dir]) == 2
    assert main(["run", "code_comments", "--data-dir", small_dir]) == 2  # no model named


def test_shared_folder_comes_from_the_session(spark):
    from tallyho.session import new_work_dir, shared_dir
    folder = shared_dir(spark)
    assert folder == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = new_work_dir(spark, "report"), new_work_dir(spark, "report")
    assert a != b and a.startswith(folder + "/report-")
