"""Row rules of the daily derivation.

Each rule maps attendance rows to attendance rows. A later rule sees and may
override what earlier ones set. Within one rule every assignment reads the
row as it was before the rule (one ``withColumns``), and a condition that is
null does not fire.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook import codes, schemas
from shiftbook.functions.clocks import hhmm, hour_text, is_blank


def _apply(rows: DataFrame, condition: Column, values: dict[str, Column]) -> DataFrame:
    """Assign ``values`` where ``condition`` holds.

    The condition is computed once into its own column; the assignments then
    read that flag, so a long chain of rules stays one small expression per
    rule instead of re-inlining every earlier rule into every condition.
    """
    flagged = rows.withColumn("_fire", F.coalesce(condition, F.lit(False)))
    fire = F.col("_fire")
    return flagged.withColumns({c: F.when(fire, v).otherwise(F.col(c)) for c, v in values.items()}).drop("_fire")


def _present() -> dict[str, Column]:
    return {
        "presence": F.lit(codes.PRESENT),
        "reason": F.lit(codes.PRESENT_REASON),
        "absence_code": F.lit(codes.PRESENT_CODE),
    }


def seed_daily(roster: DataFrame, apart: tuple[str, ...] = ()) -> DataFrame:
    """One attendance row per distinct roster tuple (and value of the columns ``apart``); the derived columns start null."""
    seeded = roster.select(*schemas.ROSTER_FIELDS, *apart).distinct()
    derived = {
        f.name: F.lit(None).cast(f.dataType)
        for f in schemas.ATTENDANCE.fields
        if f.name not in schemas.ROSTER_FIELDS
    }
    return seeded.withColumns(derived).select(*schemas.ATTENDANCE_COLUMNS, *apart)


def derive_calendar(rows: DataFrame) -> DataFrame:
    """year and month of each row from its work_date."""
    return rows.withColumns({"year": F.year("work_date"), "month": F.month("work_date")})


def blank_clocks_to_null(rows: DataFrame) -> DataFrame:
    """'' and all-space clock_in / clock_out become null."""
    return rows.withColumns(
        {c: F.when(is_blank(F.col(c)), F.lit(None).cast("string")).otherwise(F.col(c)) for c in ("clock_in", "clock_out")}
    )


def normalize_row_clocks(rows: DataFrame) -> DataFrame:
    """clock_in and clock_out written as HH:MM."""
    return rows.withColumns({c: hhmm(F.col(c)) for c in ("clock_in", "clock_out")})


def classify_worker(rows: DataFrame) -> DataFrame:
    """Worker class from worker type; a null type leaves the class as it was."""
    wt = F.col("worker_type")
    cls = F.when(wt.isNull(), F.col("worker_class"))
    for worker_type, label in codes.WORKER_CLASS_BY_TYPE.items():
        cls = cls.when(wt == worker_type, F.lit(label))
    return rows.withColumn("worker_class", cls.otherwise(F.lit(codes.OFFICE_CLASS)))


def mark_unexplained(rows: DataFrame) -> DataFrame:
    """Rows without an absence code have no presence or reason yet."""
    return _apply(
        rows,
        F.col("absence_code") == codes.NO_ABSENCE,
        {"presence": F.lit(None).cast("string"), "reason": F.lit(None).cast("string")},
    )


def mark_day_off(rows: DataFrame) -> DataFrame:
    """Rostered days off without a clock-in become free days on shift one."""
    condition = (
        F.col("schedule_code").isin(*codes.DAY_OFF_SCHEDULES)
        & F.col("clock_in").isNull()
        & (F.col("absence_code") == codes.NO_ABSENCE)
    )
    return _apply(
        rows,
        condition,
        {
            "presence": F.lit(codes.DAY_OFF),
            "reason": F.lit(codes.DAY_OFF_REASON),
            "shift": F.lit("1"),
            "absence_code": F.lit(codes.DAY_OFF_CODE),
        },
    )


def mark_union_duty(rows: DataFrame) -> DataFrame:
    """Union-duty staff at the union plants without a clock-in are present, over absences and days off."""
    condition = (
        F.col("plant").isin(*codes.UNION_PLANTS)
        & F.col("cost_center").startswith(codes.UNION_COST_CENTER_PREFIX)
        & F.col("clock_in").isNull()
    )
    return _apply(
        rows,
        condition,
        {
            "absence_code": F.lit(codes.UNION_DUTY_CODE),
            "reason": F.lit(codes.UNION_REASON),
            "presence": F.lit(codes.PRESENT),
            "shift": F.lit("1"),
            "area": F.lit(codes.UNION_AREA),
        },
    )


def presume_by_cost_center(rows: DataFrame) -> DataFrame:
    """Still-unexplained rows of the presumed-present cost centres are present."""
    condition = F.col("presence").isNull() & F.col("cost_center").startswith(codes.PRESUMED_COST_CENTER_PREFIX)
    return _apply(
        rows,
        condition,
        {
            "absence_code": F.lit(codes.PRESUMED_CODE),
            "reason": F.lit(codes.PRESENT_REASON),
            "presence": F.lit(codes.PRESENT),
        },
    )


def confirm_by_punch(rows: DataFrame) -> DataFrame:
    """Every row with a clock-in is present, over recorded absences and days off."""
    return _apply(rows, F.col("clock_in").isNotNull(), _present())


def presume_by_schedule(rows: DataFrame) -> DataFrame:
    """Rows on the always-present rota are present."""
    return _apply(rows, F.col("schedule_code") == codes.ALWAYS_PRESENT_SCHEDULE, _present())


def presume_office_staff(rows: DataFrame) -> DataFrame:
    """Unexplained office staff of the office plants are present."""
    condition = (
        F.col("plant").isin(*codes.OFFICE_PLANTS)
        & F.col("presence").isNull()
        & (F.col("worker_class") == codes.OFFICE_CLASS)
    )
    return _apply(rows, condition, _present())


def assign_day_off_shift(rows: DataFrame) -> DataFrame:
    """Present people clocking in before 13:00 on a day-off rota work shift one, even over a swap."""
    hour = hour_text(F.col("clock_in")).try_cast("int")
    condition = (
        F.col("clock_in").isNotNull()
        & (hour < codes.DAY_OFF_SHIFT_HOUR_LIMIT)
        & (F.col("presence") == codes.PRESENT)
        & F.col("schedule_code").startswith(codes.DAY_OFF_SCHEDULE_PREFIX)
    )
    return _apply(rows, condition, {"shift": F.lit(codes.DAY_OFF_SHIFT)})


def infer_actual_shift(rows: DataFrame, exempt: Column, rules=codes.SHIFT_INFERENCE_RULES) -> DataFrame:
    """Move rows to the shift their clock-in hour shows, by a rule table.

    ``rules`` holds (shift, hour, new shift, guarded); a guarded entry fires
    only when the row has no shift note and ``exempt`` is false. The (shift,
    hour) pairs are distinct, so each row fires at most once and one CASE
    over the table equals applying the entries in turn.
    """
    hour = hour_text(F.col("clock_in"))
    guard = F.col("shift_note").isNull() & ~F.coalesce(exempt, F.lit(False))
    new_shift = None
    for from_shift, at_hour, to_shift, guarded in rules:
        condition = (F.col("shift") == from_shift) & (hour == at_hour)
        if guarded:
            condition = condition & guard
        condition = F.coalesce(condition, F.lit(False))
        new_shift = F.when(condition, F.lit(to_shift)) if new_shift is None else new_shift.when(condition, F.lit(to_shift))
    flagged = rows.withColumn("_new_shift", new_shift)
    fired = F.col("_new_shift").isNotNull()
    return flagged.withColumns(
        {
            "shift": F.when(fired, F.col("_new_shift")).otherwise(F.col("shift")),
            "shift_note": F.when(fired, F.lit(codes.OTHER_SHIFT_NOTE)).otherwise(F.col("shift_note")),
        }
    ).drop("_new_shift")


def override_plant_area(rows: DataFrame, overrides: dict[str, str] = codes.PLANT_AREA_OVERRIDES) -> DataFrame:
    """Plant-specific area labels, applied last of all rules."""
    if not overrides:
        return rows
    area = None
    for plant, label in overrides.items():
        condition = F.col("plant") == plant
        area = F.when(condition, F.lit(label)) if area is None else area.when(condition, F.lit(label))
    return rows.withColumn("area", area.otherwise(F.col("area")))
