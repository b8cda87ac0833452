"""The whole batch job: re-runs, restarts and the relation to the tier queries."""

import pytest
from pyspark.sql import functions as F

from shiftbook.plans import inbox_job, queries as q
from shiftbook.sources.tables import Inputs
from tests.helpers import assert_same, rows_of


@pytest.fixture(scope="module")
def first_run(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    report = inbox_job.run_inbox_batch(spark, Inputs(spark, small), root)
    return root, report, rows_of(inbox_job.stored_tiers(spark, root))


def test_snapshots_equal_the_roll(spark, small, first_run):
    root, _, _ = first_run
    stored = inbox_job.stored_tiers(spark, root)
    rolled = q.roll_day(spark, small)
    frozen = F.col("tier") == "snapshot"
    assert_same(rows_of(stored.filter(frozen)), rows_of(rolled.filter(frozen)))
    assert stored.count() == rolled.count()


def test_failed_gates_are_reported(spark, small, first_run):
    root, report, _ = first_run
    failing = {r["path"] for r in q.reconcile_transfer(spark, small).filter(~F.col("ok")).collect()}
    assert set(report.failed_gates) == failing
