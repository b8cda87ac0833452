"""Attendance tiers and table maintenance.

History rows are kept in one store and told apart by ``tier``: the open day
('daily'), the rest of the outgoing day's month ('month'), closed months
('year'), plus a frozen copy of every closed day as it stood at close
('snapshot'). The functions here return a table's next state; writers in
``shiftbook.plans.store`` persist it.
"""

from __future__ import annotations

import datetime as dt
import logging
import operator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook import schemas

log = logging.getLogger(__name__)

COMPARISONS = {
    "=": operator.eq,
    "<>": operator.ne,
    "<": operator.lt,
    "<=": operator.le,
    ">": operator.gt,
    ">=": operator.ge,
}


def period_row_counts(rows: DataFrame, column: str = "work_date") -> DataFrame:
    """Rows per period value; the check made before and after each transfer."""
    return rows.groupBy(column).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def roster_grain_violations(seeded: DataFrame) -> DataFrame:
    """Employee-days holding more than one distinct roster row."""
    return (
        seeded.groupBy("employee_id", "work_date")
        .agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        .filter(F.col("rows") > 1)
    )


def assign_tiers(history: DataFrame, open_day: dt.date | None, outgoing_day: dt.date | None) -> DataFrame:
    """Tier every history row by the open and outgoing day, and add a snapshot copy of each closed day."""
    day = F.col("work_date")
    if open_day is None:
        return history.withColumn("tier", F.lit("daily")).limit(0)
    if outgoing_day is not None:
        same_month = (F.year(day) == outgoing_day.year) & (F.month(day) == outgoing_day.month)
    else:
        same_month = F.lit(False)
    closed = F.when(same_month, F.lit("month")).otherwise(F.lit("year"))
    held_in = F.when(day == F.lit(open_day), F.array(F.lit("daily"))).when(
        day < F.lit(open_day), F.array(closed, F.lit("snapshot"))
    )
    return history.withColumn("tier", F.explode(held_in))


def checked_transfer(source: DataFrame, copied: DataFrame) -> DataFrame:
    """``copied`` if it holds as many rows of every period as ``source``; otherwise nothing moves.

    A mismatch is logged with its first periods. ``copied`` should be a stored
    table, so that what was counted is what moves.
    """
    wanted = period_row_counts(source).select(F.col("work_date").alias("_day"), F.col("rows").alias("expected"))
    both = period_row_counts(copied).join(wanted, F.col("work_date").eqNullSafe(F.col("_day")), "full")
    wrong = both.filter(~F.col("rows").eqNullSafe(F.col("expected")))
    found = wrong.select(F.coalesce("work_date", "_day").alias("day"), "rows", "expected").orderBy("day").limit(10).collect()
    for r in found:
        log.error("transfer stopped: %s rows of %s copied, %s expected", r["rows"] or 0, r["day"], r["expected"] or 0)
    return copied.limit(0) if found else copied


def close_month(history: DataFrame, open_day: dt.date, outgoing_day: dt.date | None) -> DataFrame:
    """Rows of months before the outgoing day's month, as moved into the year table."""
    tiered = assign_tiers(history, open_day, outgoing_day)
    return tiered.filter(F.col("tier") == "year").select(*schemas.ATTENDANCE_COLUMNS)


def closing_rows(history: DataFrame, outgoing_day: dt.date | None) -> DataFrame:
    """The source of a month close: rows dated before the outgoing day's month."""
    if outgoing_day is None:
        return history.limit(0)
    return history.filter(F.col("work_date") < F.lit(outgoing_day.replace(day=1)))


def snapshot_daily(history: DataFrame, open_day: dt.date) -> DataFrame:
    """Every closed day as the daily derivation left it."""
    return history.filter(F.col("work_date") < F.lit(open_day)).select(*schemas.ATTENDANCE_COLUMNS)


def append_rows(target: DataFrame, source: DataFrame) -> DataFrame:
    """Target plus source, duplicates kept; neither input changes."""
    return target.select(*schemas.ATTENDANCE_COLUMNS).unionByName(source.select(*schemas.ATTENDANCE_COLUMNS))


def delete_by_date(rows: DataFrame, op: str = "=", date: dt.date | None = None) -> DataFrame:
    """Rows for which ``work_date op date`` is not true; null dates always stay."""
    compare = COMPARISONS[op]
    matches = compare(F.col("work_date"), F.lit(date).cast("date"))
    return rows.filter(~F.coalesce(matches, F.lit(False)))


def replace_snapshot(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """The incoming day when it has rows; otherwise the current day stays."""
    return current if incoming.isEmpty() else incoming


def replace_day(month: DataFrame, daily: DataFrame, day: dt.date | None) -> DataFrame:
    """Month rows not dated ``day`` plus the daily rows, so a re-run never duplicates the day."""
    kept = delete_by_date(month, "=", day) if day is not None else month
    return kept.select(*schemas.ATTENDANCE_COLUMNS).unionByName(daily.select(*schemas.ATTENDANCE_COLUMNS))


def expire_punches(live: DataFrame, open_day: dt.date | None) -> DataFrame:
    """Live punches dated the open day; everything else leaves the live store."""
    return live.filter(F.coalesce(F.col("work_date") == F.lit(open_day).cast("date"), F.lit(False)))


ARCHIVE_COLUMNS = ["employee_id", "work_date", "year", "month", "clock", "direction"]


def archive_punches(archive: DataFrame, live: DataFrame, open_day: dt.date | None) -> DataFrame:
    """The archive plus every distinct live punch not dated the open day that it lacks."""
    leaving = live.filter(F.coalesce(F.col("work_date") != F.lit(open_day).cast("date"), F.lit(True)))
    fresh = leaving.select(*ARCHIVE_COLUMNS).distinct()
    held = archive.select(*ARCHIVE_COLUMNS)
    added = fresh.join(held, [fresh[c].eqNullSafe(held[c]) for c in ARCHIVE_COLUMNS], "left_anti")
    return held.unionByName(added)


def punch_housekeeping(archive: DataFrame, live: DataFrame, open_day: dt.date | None) -> DataFrame:
    """Archive first, then trim the live store: every distinct punch sits in exactly one store."""
    archived = archive_punches(archive, live, open_day)
    kept = expire_punches(live, open_day)
    return archived.withColumns({"file_seq": F.lit(None).cast("int"), "store": F.lit("archive")}).unionByName(
        kept.select(*schemas.PUNCH_COLUMNS).withColumn("store", F.lit("live"))
    )
