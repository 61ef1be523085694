"""The command-line runner lists jobs and runs one into a folder."""

from __future__ import annotations

from cohort_analytics.__main__ import jobs, main
from cohort_analytics.session import new_run_dir


def test_lists_every_plan_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.splitlines()
    assert "account_balances()" in listed
    assert any(line.startswith("promote_students(requests") for line in listed)
    assert len(jobs()) == len(listed)


def test_runs_a_job_into_a_folder(spark, sf001):
    out = new_run_dir(spark, "test_cli")
    fn = jobs()["fee_dashboard"]
    fn(spark, sf001).write.mode("overwrite").parquet(out)
    assert spark.read.parquet(out).count() == 1
