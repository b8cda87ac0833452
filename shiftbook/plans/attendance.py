"""The daily derivation: roster rows, punches and lookups to attendance rows.

The steps run in a fixed order; each reads what the previous one left. The
whole chain is one Spark plan over every work date at once: every join is
keyed by (employee, day) or by a broadcast dictionary key, so the same plan
derives one day or ten years, and the rows are shuffled by (employee, day)
once and stay partitioned that way through the later joins.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftbook import codes
from shiftbook.operators import delegations as deleg
from shiftbook.operators import lookups, punches, rules

DAY_KEY = ["employee_id", "work_date"]


@dataclass(frozen=True)
class Lookups:
    """The four lookup tables of the derivation."""

    area_map: DataFrame
    absence_codes: DataFrame
    schedule_codes: DataFrame
    delegations: DataFrame


STEPS = [
    "seed_daily",
    "derive_calendar",
    "lookup_area",
    "blank_clocks_to_null",
    "normalize_clock",
    "attach_clock_in",
    "attach_clock_out",
    "classify_worker",
    "lookup_absence",
    "mark_unexplained",
    "mark_day_off",
    "mark_union_duty",
    "presume_by_cost_center",
    "mark_unexplained_again",
    "confirm_by_punch",
    "presume_by_schedule",
    "presume_office_staff",
    "lookup_shift",
    "apply_shift_swaps",
    "assign_day_off_shift",
    "infer_actual_shift",
    "override_plant_area",
]

# The minimal slice: present or not, why, and on which shift.
CORE_STEPS = [
    "seed_daily",
    "attach_clock_in",
    "attach_clock_out",
    "lookup_absence",
    "mark_unexplained",
    "mark_day_off",
    "confirm_by_punch",
    "lookup_shift",
]

CORE_COLUMNS = [
    "employee_id",
    "work_date",
    "schedule_code",
    "absence_code",
    "clock_in",
    "clock_out",
    "presence",
    "reason",
    "shift",
]


def exemption_flag(rows: DataFrame, delegations: DataFrame, days: DataFrame, apart: tuple[str, ...] = ()) -> DataFrame:
    """Add ``_exempt``: the row's (employee, day) has a direct-production row and an exempting delegation."""
    exempt_days = deleg.covering_days(deleg.exempting(delegations), days).select(*DAY_KEY).distinct()
    flagged = rows.join(exempt_days.withColumn("_covered", F.lit(True)), DAY_KEY, "left")
    direct = F.max((F.col("worker_class") == codes.DIRECT_CLASS).cast("int")).over(Window.partitionBy(*DAY_KEY, *apart))
    return flagged.withColumn("_exempt", F.coalesce(F.col("_covered"), F.lit(False)) & (F.coalesce(direct, F.lit(0)) == 1)).drop("_covered")


def derive(
    roster: DataFrame,
    live_punches: DataFrame,
    refs: Lookups,
    steps: list[str] = STEPS,
    until: str | None = None,
    require_after_in: bool = False,
    record: dict | None = None,
    apart: tuple[str, ...] = (),
) -> DataFrame:
    """Run ``steps`` in order (up to and including ``until``) from the roster rows.

    ``live_punches`` are merged punches with HH:MM clocks. When ``record`` is
    a dict, the rows after each step are stored in it under the step's name.
    ``apart`` names columns of both inputs that tell versions of an
    employee-day apart: each version is derived from its own rows and punches.
    """
    if until is not None:
        steps = steps[: steps.index(until) + 1]
    rows = rules.seed_daily(roster, apart)
    if record is not None:
        record["seed_daily"] = rows
    days = rows.select(*DAY_KEY).distinct()
    both_clocks = "attach_clock_in" in steps and "attach_clock_out" in steps
    for step in steps[1:]:
        if step == "derive_calendar":
            rows = rules.derive_calendar(rows)
        elif step == "lookup_area":
            rows = lookups.lookup_area(rows, refs.area_map)
        elif step == "blank_clocks_to_null":
            rows = rules.blank_clocks_to_null(rows)
        elif step == "normalize_clock":
            rows = rules.normalize_row_clocks(rows)
        elif step == "attach_clock_in":
            if record is not None:
                record["attach_clock_in"] = punches.attach_clock_in(rows, live_punches)
            if both_clocks:
                rows = punches.attach_day_clocks(rows, live_punches, require_after_in, apart)
            else:
                rows = punches.attach_clock_in(rows, live_punches)
        elif step == "attach_clock_out":
            if not both_clocks:
                rows = punches.attach_clock_out(rows, live_punches, require_after_in)
        elif step == "classify_worker":
            rows = rules.classify_worker(rows)
        elif step == "lookup_absence":
            rows = lookups.lookup_absence(rows, refs.absence_codes)
        elif step in ("mark_unexplained", "mark_unexplained_again"):
            rows = rules.mark_unexplained(rows)
        elif step == "mark_day_off":
            rows = rules.mark_day_off(rows)
        elif step == "mark_union_duty":
            rows = rules.mark_union_duty(rows)
        elif step == "presume_by_cost_center":
            rows = rules.presume_by_cost_center(rows)
        elif step == "confirm_by_punch":
            rows = rules.confirm_by_punch(rows)
        elif step == "presume_by_schedule":
            rows = rules.presume_by_schedule(rows)
        elif step == "presume_office_staff":
            rows = rules.presume_office_staff(rows)
        elif step == "lookup_shift":
            rows = lookups.lookup_shift(rows, refs.schedule_codes)
        elif step == "apply_shift_swaps":
            rows = deleg.apply_shift_swaps(rows, refs.delegations)
        elif step == "assign_day_off_shift":
            rows = rules.assign_day_off_shift(rows)
        elif step == "infer_actual_shift":
            columns = rows.columns
            rows = exemption_flag(rows, refs.delegations, days, apart)
            rows = rules.infer_actual_shift(rows, F.col("_exempt")).select(*columns)
        elif step == "override_plant_area":
            rows = rules.override_plant_area(rows)
        else:
            raise ValueError(f"unknown step {step}")
        if record is not None and not (step == "attach_clock_in" and "attach_clock_in" in record):
            record[step] = rows
    return rows


def all_steps(roster: DataFrame, live_punches: DataFrame, refs: Lookups) -> dict[str, DataFrame]:
    """The rows after every step of the derivation, built as one chain of plans."""
    record: dict[str, DataFrame] = {}
    derive(roster, live_punches, refs, record=record)
    return record


def daily_attendance(roster: DataFrame, live_punches: DataFrame, refs: Lookups, apart: tuple[str, ...] = ()) -> DataFrame:
    """Every roster row's attendance for all work dates at once."""
    return derive(roster, live_punches, refs, apart=apart)


def attendance_core(roster: DataFrame, live_punches: DataFrame, refs: Lookups) -> DataFrame:
    """Present or not, why, and on which shift, from the minimal rule set."""
    return derive(roster, live_punches, refs, steps=CORE_STEPS).select(*CORE_COLUMNS)
