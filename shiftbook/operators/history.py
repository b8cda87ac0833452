"""Repair of closed days from punches that arrive after their day closed.

Closed rows are repaired, never re-derived: the clock columns and the status
of the entry are set, while reason, shift, shift note and area keep what the
daily derivation gave them. Entries are repaired before exits, so a day whose
entry and exit both arrive late gets both.

All four repairs read one per-(employee, day) aggregate of the punches: each
punch counts for its own day and, as a possible overnight exit, for the day
before. So the repair is one aggregation and one join, whatever the number
of punches per person.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook import codes

DAY_KEY = ["employee_id", "work_date"]
REPAIRED_COLUMNS = ["clock_in", "clock_out", "absence_code", "presence"]


def repair_clocks(
    late: DataFrame, archive: DataFrame, late_filter: Column | None = None, apart: tuple[str, ...] = ()
) -> DataFrame:
    """Per (employee, day), and value of the columns ``apart``, the clocks the repairs use.

    Columns: archive_first_in, late_first_in, late_last_out (same day),
    late_morning_out and archive_morning_out (exits of the next day before
    10:00). ``late_filter`` may restrict which late punches count for which
    day; it sees the punch columns plus ``key_date``, the day the punch would
    repair.
    """
    src = (
        late.select("employee_id", "work_date", "clock", "direction", *apart, *[c for c in late.columns if c.startswith("t_")])
        .withColumn("_late", F.lit(True))
        .unionByName(
            archive.select("employee_id", "work_date", "clock", "direction", *apart).withColumn("_late", F.lit(False)),
            allowMissingColumns=True,
        )
    )
    # Each punch bears on its own day, and an exit also on the day before.
    keyed = src.withColumn(
        "_role", F.explode(F.when(F.col("direction") == 1, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0))))
    ).withColumn("key_date", F.date_sub("work_date", F.col("_role")))
    morning = (F.col("_role") == 1) & (F.col("clock") < codes.OVERNIGHT_EXIT_BEFORE)
    keyed = keyed.filter((F.col("_role") == 0) | morning)
    if late_filter is not None:
        keyed = keyed.filter(~F.col("_late") | F.coalesce(late_filter, F.lit(False)))
    same = F.col("_role") == 0
    late_flag, archive_flag = F.col("_late"), ~F.col("_late")
    entry, exit_ = F.col("direction") == 0, F.col("direction") == 1
    clock = F.col("clock")
    return (
        keyed.groupBy("employee_id", "key_date", *apart)
        .agg(
            F.min(F.when(archive_flag & same & entry, clock)).alias("archive_first_in"),
            F.min(F.when(late_flag & same & entry, clock)).alias("late_first_in"),
            F.max(F.when(late_flag & same & exit_, clock)).alias("late_last_out"),
            F.min(F.when(late_flag & morning, clock)).alias("late_morning_out"),
            F.min(F.when(archive_flag & morning, clock)).alias("archive_morning_out"),
        )
        .withColumnRenamed("key_date", "work_date")
    )


def _set_where(df: DataFrame, condition: Column, values: dict[str, Column]) -> DataFrame:
    """Assign ``values`` where ``condition`` holds (and the row may change), evaluating it once."""
    flagged = df.withColumn("_hit", F.coalesce(condition, F.lit(False)) & F.col("_may_change"))
    return flagged.withColumns({c: F.when(F.col("_hit"), v).otherwise(F.col(c)) for c, v in values.items()}).drop("_hit")


def _restore_archived_clock_in(df: DataFrame) -> DataFrame:
    return _set_where(df, F.col("archive_first_in").isNotNull(), {"clock_in": F.col("archive_first_in")})


def _backfill_clock_in(df: DataFrame) -> DataFrame:
    return _set_where(
        df,
        F.col("late_first_in").isNotNull(),
        {
            "clock_in": F.col("late_first_in"),
            "absence_code": F.lit(codes.PRESENT_CODE),
            "presence": F.lit(codes.PRESENT),
        },
    )


def _close_overnight_shifts(df: DataFrame) -> DataFrame:
    exit_ = F.coalesce(F.col("late_morning_out"), F.col("archive_morning_out"))
    open_shift = F.col("clock_in").isNotNull() & F.col("clock_out").isNull() & exit_.isNotNull()
    return _set_where(df, open_shift, {"clock_out": exit_})


def _backfill_clock_out(df: DataFrame) -> DataFrame:
    hit = F.col("clock_in").isNotNull() & F.col("clock_out").isNull() & F.col("late_last_out").isNotNull()
    return _set_where(
        df,
        hit,
        {
            "clock_out": F.col("late_last_out"),
            "absence_code": F.lit(codes.PRESENT_CODE),
            "presence": F.lit(codes.PRESENT),
        },
    )


REPAIR_STEPS = {
    "restore_archived_clock_in": _restore_archived_clock_in,
    "backfill_clock_in": _backfill_clock_in,
    "close_overnight_shifts": _close_overnight_shifts,
    "backfill_clock_out": _backfill_clock_out,
}

REPAIR_ORDER = ["restore_archived_clock_in", "backfill_clock_in", "close_overnight_shifts", "backfill_clock_out"]


def repair(
    history: DataFrame,
    late: DataFrame,
    archive: DataFrame,
    steps: list[str] | None = None,
    late_filter: Column | None = None,
    may_change: Column | None = None,
    extra: dict[str, Column] | None = None,
    apart: tuple[str, ...] = (),
) -> DataFrame:
    """Apply the repair steps (default: all, entries before exits) to ``history``.

    Rows for which ``may_change`` is false are returned as they were.
    ``extra`` adds columns computed from the repaired row and ``repair_clocks``.
    ``apart`` names columns of all inputs that tell versions of an employee-day apart.
    """
    df = history.join(repair_clocks(late, archive, late_filter, apart), [*DAY_KEY, *apart], "left")
    df = df.withColumn("_may_change", may_change if may_change is not None else F.lit(True))
    for name in steps or REPAIR_ORDER:
        df = REPAIR_STEPS[name](df)
    return df.select(*history.columns, *[c.alias(name) for name, c in (extra or {}).items()])


def restore_archived_clock_in(history: DataFrame, archive: DataFrame) -> DataFrame:
    """Overwrite clock_in from the archived same-day entry; status is unchanged."""
    return repair(history, archive.limit(0), archive, ["restore_archived_clock_in"])


def backfill_clock_in(history: DataFrame, late: DataFrame) -> DataFrame:
    """A late same-day entry overwrites clock_in and marks the day present; reason is kept."""
    return repair(history, late, late.limit(0), ["backfill_clock_in"])


def close_overnight_shifts(history: DataFrame, late: DataFrame, archive: DataFrame) -> DataFrame:
    """An entry without exit takes the next morning's earliest exit before 10:00, late punches first."""
    return repair(history, late, archive, ["close_overnight_shifts"])


def backfill_clock_out(history: DataFrame, late: DataFrame) -> DataFrame:
    """An entry without exit takes the latest late same-day exit and is marked present."""
    return repair(history, late, late.limit(0), ["backfill_clock_out"])
