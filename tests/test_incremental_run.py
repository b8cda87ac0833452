"""Runs that follow each other: only changed days are written, and the result and log of changes are those of one run."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shiftbook import schemas
from shiftbook.plans import inbox_job
from shiftbook.sources.tables import Inputs
from tests.helpers import assert_same, rows_of


@pytest.fixture(scope="module")
def split_runs(spark, small, tmp_path_factory):
    """The inbox loaded in one run, and in four runs that each see some more files."""
    inputs = Inputs(spark, small)
    whole, split = (str(tmp_path_factory.mktemp(name)) for name in ("whole", "split"))
    inbox_job.run_inbox_batch(spark, inputs, whole, log_changes=True)
    order = [r["path"] for r in inputs.feed_files.orderBy("modified_at", "path").collect()]
    reports = []
    for end in (len(order) // 2, len(order) - 9, len(order) - 1, len(order)):
        seen = inputs.feed_files.filter(F.col("path").isin(order[:end]))
        files = set(Path(split, "attendance").rglob("*.parquet"))
        times = {f: f.stat().st_mtime_ns for f in files}
        reports.append(inbox_job.run_inbox_batch(spark, inputs, split, manifest=seen, log_changes=True))
        assert all(f.stat().st_mtime_ns == t for f, t in times.items())
    return whole, split, reports


def test_a_changed_lookup_derives_every_day_again(spark, small, tmp_path):
    inputs = Inputs(spark, small)
    order = [r["path"] for r in inputs.feed_files.orderBy("modified_at", "path").collect()]
    root, fresh = str(tmp_path / "store"), str(tmp_path / "fresh")
    inbox_job.run_inbox_batch(spark, inputs, root, manifest=inputs.feed_files.filter(F.col("path") != order[-1]))
    changed = Inputs(spark, small)
    changed._cache["area_map"] = inputs.area_map.withColumn("area", F.concat(F.lit("new "), "area"))
    inbox_job.run_inbox_batch(spark, changed, root)
    inbox_job.run_inbox_batch(spark, changed, fresh)
    assert_same(rows_of(inbox_job.stored_tiers(spark, root)), rows_of(inbox_job.stored_tiers(spark, fresh)))


def test_a_month_closes_with_all_its_rows(spark, split_runs):
    _, split, _ = split_runs
    tiers = inbox_job.stored_tiers(spark, split)
    months = {r["tier"]: r["days"] for r in tiers.groupBy("tier").agg(F.collect_set(F.trunc("work_date", "month")).alias("days")).collect()}
    assert months["month"] == [dt.date(2027, 1, 1)] and dt.date(2026, 12, 1) in months["year"]


def test_the_change_log_does_not_depend_on_how_files_are_grouped_into_runs(spark, split_runs):
    whole, split, _ = split_runs
    log = inbox_job.stored_changes(spark, whole)
    assert_same(rows_of(inbox_job.stored_changes(spark, split)), rows_of(log))
    assert {r[0] for r in log.select("change").distinct().collect()} == {"added", "removed"}
    sides = log.groupBy(*schemas.ATTENDANCE_COLUMNS, "file_seq").agg(F.count_distinct("change").alias("n"))
    assert sides.filter("n > 1").isEmpty()
