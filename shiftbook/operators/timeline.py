"""Arrival order of roster days: reconcile gate, open period and late punches.

The daily table always holds the newest roster day that passed its gate (the
open day, O) and the month table the month of the day before it (the
outgoing day, P). Both move only when a roster file arrives, so they are a
step function of the file sequence. ``arrival_timeline`` computes that
function for every file at once: one event per distinct roster day (bounded
by the calendar, not by the data volume) is ordered by first arrival, and
each event's state is spread over the file numbers it covers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook import schemas


def reconcile_transfer(roster: DataFrame) -> DataFrame:
    """Per roster file: its period (latest day), distinct rows copied, rows of that period, and the gate."""
    seeded = roster.select("path", "file_seq", *schemas.ROSTER_FIELDS).distinct()
    per_day = seeded.groupBy("path", "file_seq", "work_date").agg(F.count(F.lit(1)).alias("_n"))
    per_file = per_day.groupBy("path", "file_seq").agg(
        F.max("work_date").alias("period"),
        F.sum("_n").alias("copied"),
        F.max_by("_n", "work_date").alias("expected"),
    )
    return per_file.select(
        "path",
        F.col("file_seq").cast("int"),
        "period",
        F.col("copied").cast("bigint"),
        F.col("expected").cast("bigint"),
        (F.col("copied") == F.col("expected")).alias("ok"),
    )


def passed_rosters(roster: DataFrame, gate: DataFrame) -> DataFrame:
    """Roster rows of files whose gate is ok."""
    return roster.join(gate.filter("ok").select("path"), "path", "left_semi")


def open_period(gate: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """One row: the open day, the outgoing day before it, and the month the month table holds.

    Computed over the gated periods (one per passing roster file). With no
    passing roster the open day is ``as_of``.
    """
    periods = gate.filter("ok").select("period").distinct()
    days = periods.agg(F.array_sort(F.collect_set("period")).alias("_days"))
    fallback = F.lit(as_of).cast("date") if as_of is not None else F.lit(None).cast("date")
    open_day = F.coalesce(F.try_element_at("_days", F.lit(-1)), fallback)
    outgoing = F.when(F.size("_days") > 1, F.try_element_at("_days", F.lit(-2)))
    month_of = F.coalesce(outgoing, open_day)
    return days.select(
        open_day.alias("open_day"),
        outgoing.alias("outgoing_day"),
        F.year(month_of).alias("month_year"),
        F.month(month_of).alias("month_month"),
    )


def arrival_timeline(gate: DataFrame, last_seq: int, since: int = 1) -> DataFrame:
    """For each file number s in since..last_seq: the open and outgoing day seen by a file arriving at s.

    The state at s comes from passing roster files with file_seq < s. Files
    before the first passing roster get null days.
    """
    events = gate.filter("ok").groupBy("period").agg(F.min("file_seq").alias("first_seq"))
    order = Window.orderBy("first_seq")
    upto_before = order.rowsBetween(Window.unboundedPreceding, -1)
    events = events.withColumn("_prev_max", F.max("period").over(upto_before))
    events = events.withColumns(
        {
            "_new_max": F.col("_prev_max").isNull() | (F.col("period") > F.col("_prev_max")),
            "open_day": F.greatest("period", "_prev_max"),
            "_next_seq": F.lead("first_seq").over(order),
        }
    )
    events = events.withColumn(
        "_grp", F.sum(F.col("_new_max").cast("int")).over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    in_group = Window.partitionBy("_grp").orderBy("first_seq").rowsBetween(Window.unboundedPreceding, 0)
    events = events.withColumn(
        "outgoing_day",
        F.greatest(
            F.first("_prev_max").over(in_group),
            F.max(F.when(~F.col("_new_max"), F.col("period"))).over(in_group),
        ),
    )
    lo = F.greatest(F.col("first_seq") + 1, F.lit(since))
    hi = F.coalesce(F.col("_next_seq"), F.lit(last_seq))
    spread = events.filter(lo <= hi).withColumn("file_seq", F.explode(F.sequence(lo, hi)))
    month_of = F.coalesce("outgoing_day", "open_day")
    return spread.select(
        F.col("file_seq").cast("int"),
        "open_day",
        "outgoing_day",
        F.year(month_of).alias("month_year"),
        F.month(month_of).alias("month_month"),
    )


def last_file_seq(files: DataFrame) -> int:
    """Highest file number of a file listing (0 when empty)."""
    value = files.agg(F.max("file_seq")).first()[0]
    return int(value or 0)


def late_punches(punches: DataFrame, timeline: DataFrame) -> DataFrame:
    """Mark each punch late when a passing roster of a later day arrived before its file."""
    joined = punches.join(timeline.select("file_seq", "open_day"), "file_seq", "left")
    is_late = F.coalesce(F.col("open_day") > F.col("work_date"), F.lit(False))
    return joined.select(
        "employee_id",
        "work_date",
        "clock",
        "direction",
        F.col("file_seq").cast("int"),
        is_late.alias("is_late"),
        *[c for c in ("year", "month") if c in punches.columns],
    )
