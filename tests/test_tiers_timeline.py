"""Arrival timeline, tiers across a month end, and table maintenance."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftbook import schemas
from shiftbook.operators import tiers, timeline
from tests.helpers import assert_same, rows_of

D = dt.date
GATE = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("file_seq", T.IntegerType()),
        T.StructField("period", T.DateType()),
        T.StructField("copied", T.LongType()),
        T.StructField("expected", T.LongType()),
        T.StructField("ok", T.BooleanType()),
    ]
)

# (file_seq, period, ok): a month end, a failing file, a repeated day and a late older roster.
FILES = [(1, D(2024, 1, 31), True), (5, D(2024, 2, 1), True), (9, D(2024, 2, 2), True),
         (12, D(2024, 2, 3), False), (14, D(2024, 2, 2), True), (16, D(2024, 1, 30), True), (20, D(2024, 2, 5), True)]


def _gate(spark):
    return spark.createDataFrame([(f"/r{s}", s, p, 1, 1 if ok else 0, ok) for s, p, ok in FILES], GATE)


def _brute(seq):
    days = sorted({p for s, p, ok in FILES if ok and s < seq})
    o = days[-1] if days else None
    p = days[-2] if len(days) > 1 else None
    m = p or o
    return o, p, (m.year if m else None), (m.month if m else None)


def test_timeline_matches_file_by_file_state(spark):
    line = {r["file_seq"]: r for r in timeline.arrival_timeline(_gate(spark), 24).collect()}
    for seq in range(1, 25):
        expected = _brute(seq)
        if expected[0] is None:
            assert seq not in line
            continue
        r = line[seq]
        assert (r["open_day"], r["outgoing_day"], r["month_year"], r["month_month"]) == expected, seq


def test_open_period_over_all_rosters(spark):
    r = timeline.open_period(_gate(spark)).first()
    assert (r["open_day"], r["outgoing_day"], r["month_year"], r["month_month"]) == (D(2024, 2, 5), D(2024, 2, 2), 2024, 2)
    empty = timeline.open_period(_gate(spark).limit(0), as_of=D(2024, 3, 1)).first()
    assert (empty["open_day"], empty["outgoing_day"], empty["month_month"]) == (D(2024, 3, 1), None, 3)


def _rows(spark, days):
    base = {c: None for c in schemas.ATTENDANCE_COLUMNS}
    return spark.createDataFrame([dict(base, employee_id=1, work_date=d) for d in days], schemas.ATTENDANCE)


def test_month_closes_only_after_a_later_roster(spark):
    history = _rows(spark, [D(2024, 1, 31), D(2024, 2, 1)])
    tiered = {(r["work_date"], r["tier"]) for r in tiers.assign_tiers(history, D(2024, 2, 1), D(2024, 1, 31)).collect()}
    assert tiered == {(D(2024, 1, 31), "month"), (D(2024, 2, 1), "daily"), (D(2024, 1, 31), "snapshot")}
    history = _rows(spark, [D(2024, 1, 31), D(2024, 2, 1), D(2024, 2, 2)])
    tiered = {(r["work_date"], r["tier"]) for r in tiers.assign_tiers(history, D(2024, 2, 2), D(2024, 2, 1)).collect()}
    assert (D(2024, 1, 31), "year") in tiered and (D(2024, 2, 1), "month") in tiered and (D(2024, 2, 2), "daily") in tiered
    assert tiers.close_month(history, D(2024, 2, 2), D(2024, 2, 1)).count() == 1


def test_delete_and_replace_day(spark):
    rows = _rows(spark, [D(2024, 1, 30), D(2024, 1, 31), D(2024, 2, 1)]).unionByName(
        _rows(spark, [D(2024, 1, 31)]).withColumn("work_date", F.lit(None).cast("date"))
    )
    assert tiers.delete_by_date(rows, "=", D(2024, 1, 31)).count() == 3
    assert tiers.delete_by_date(rows, "<", D(2024, 2, 1)).count() == 2
    assert tiers.delete_by_date(rows, ">=", D(2024, 1, 31)).count() == 2
    month = _rows(spark, [D(2024, 1, 30), D(2024, 1, 31)])
    daily = _rows(spark, [D(2024, 1, 31)])
    once = tiers.replace_day(month, daily, D(2024, 1, 31))
    twice = tiers.replace_day(once, daily, D(2024, 1, 31))
    assert_same(rows_of(once), rows_of(twice))
    assert once.filter(F.col("work_date") == D(2024, 1, 31)).count() == 1


def test_housekeeping_keeps_every_punch_once(spark):
    live = spark.createDataFrame(
        [(1, D(2024, 1, 31), 2024, 1, "06:00", 0, 3), (1, D(2024, 2, 1), 2024, 2, "06:01", 0, 4),
         (2, D(2024, 1, 30), 2024, 1, "22:00", 0, 2)],
        schemas.PUNCH,
    )
    kept = tiers.punch_housekeeping(live.limit(0), live, D(2024, 2, 1))
    stores = {(r["employee_id"], r["work_date"]): r["store"] for r in kept.collect()}
    assert stores == {(1, D(2024, 1, 31)): "archive", (1, D(2024, 2, 1)): "live", (2, D(2024, 1, 30)): "archive"}
    archive = tiers.archive_punches(live.limit(0), live, D(2024, 2, 1))
    again = tiers.archive_punches(archive, live, D(2024, 2, 1))
    assert again.count() == archive.count() == 2
    assert tiers.replace_snapshot(archive, archive.limit(0)).count() == 2


def test_transfer_moves_nothing_on_a_count_mismatch(spark):
    source = _rows(spark, [D(2024, 1, 30), D(2024, 1, 30), D(2024, 1, 31)])
    assert tiers.checked_transfer(source, source).count() == 3
    assert tiers.checked_transfer(source, source.distinct()).count() == 0
    assert tiers.checked_transfer(source, source.limit(0)).count() == 0
