"""The nightly run: a stopped run goes on where it was, and a second night adds nothing twice."""

from __future__ import annotations

import pytest

from cohort_analytics.operators import ledger
from cohort_analytics.plans import ledger_jobs
from cohort_analytics.plans.nightly_jobs import nightly_refresh
from cohort_analytics.session import new_run_dir
from cohort_analytics.sources.releases import Release

AS_OF = "2027-01-01 00:00:00"


def counts(release: Release) -> dict[str, int]:
    return {t: release.read(t).count() for t in ("students", "fee_accounts", "fee_payments", "quarantine", "positions")}


def test_stopped_run_resumes_and_second_night_adds_nothing(spark, odd, monkeypatch):
    target = new_run_dir(spark, "nightly")

    def stop(*args):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patched:
        patched.setattr(ledger, "student_positions", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            nightly_refresh(spark, odd, target, "2027-01-01", AS_OF)
    assert Release.latest(spark, target) is None
    before = {f: set(Release(spark, target, "2027-01-01").read(f).inputFiles()) for f in ("new_bills", "fee_payments")}

    first = nightly_refresh(spark, odd, target, "2027-01-01", AS_OF)
    release = Release.latest(spark, target)
    assert release.name == "2027-01-01"
    assert {f: set(release.read(f).inputFiles()) for f in before} == before  # complete tables were not written again
    assert first.selectExpr("sum(paid)").first() == ledger_jobs.account_balances(spark, odd).selectExpr("sum(total_paid)").first()
    assert release.read("new_bills").count() == first.selectExpr("sum(new_bill_count)").first()[0] > 0

    second = nightly_refresh(spark, odd, target, "2027-01-02", AS_OF)
    assert counts(Release.latest(spark, target)) == counts(release)
    assert Release.latest(spark, target).read("new_bills").count() == 0
    same = ["student_id", "bill_count", "expected", "paid", "balance"]
    assert second.select(same).exceptAll(first.select(same)).isEmpty()
    assert nightly_refresh(spark, odd, target, "2027-01-02", AS_OF).count() == second.count()
