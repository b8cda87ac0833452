"""Named queries over an input folder: each takes (spark, folder) and returns a DataFrame.

Every query reads the folder's whole tables (the inbox listing, its line
bytes, the ledger and the lookups) and runs one stage of the engine, so a
user can inspect any intermediate result of a run without writing anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook import schemas
from shiftbook.operators import delegations as deleg
from shiftbook.operators import history as hist
from shiftbook.operators import lookups, punches, staff, stays, tiers
from shiftbook.plans import attendance, inbox_job
from shiftbook.plans.feed import FeedRun
from shiftbook.session import materialize, new_run_folder
from shiftbook.sources import punch_lines, roster_lines


def _run(spark: SparkSession, folder: str) -> FeedRun:
    return FeedRun.shared(spark, folder)


# Inbox and ingest.


def file_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox files numbered in arrival order."""
    return _run(spark, folder).manifest


def new_files(spark: SparkSession, folder: str) -> DataFrame:
    """Inbox files no earlier run loaded."""
    return _run(spark, folder).new_files


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every new file, without terminator, flagged when too short to load."""
    return _run(spark, folder).lines.select("path", "file_seq", "line_no", "content", "skipped")


def route_files(spark: SparkSession, folder: str) -> DataFrame:
    """Roster or punch export, for each new file."""
    return _run(spark, folder).routes.select("path", "file_seq", "kind")


def ingest_punches(spark: SparkSession, folder: str) -> DataFrame:
    """Typed badge punches of the new punch files, repeats kept."""
    return _run(spark, folder).staged_punches


def punch_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined punch lines with their reason."""
    return punch_lines.rejected_lines(_run(spark, folder).parsed_punches)


def ingest_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Typed roster rows of the new roster files, one per valid line."""
    return _run(spark, folder).roster


def roster_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined roster lines with their reason."""
    return roster_lines.rejected_lines(_run(spark, folder).parsed_roster)


def clean_names(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded full name of each valid roster line."""
    return _run(spark, folder).roster.select("path", "line_no", "full_name")


def default_absence_code(spark: SparkSession, folder: str) -> DataFrame:
    """Absence code of each valid roster line, '0' when not numeric."""
    return _run(spark, folder).roster.select("path", "line_no", "absence_code")


# Punch store.


def merge_new_punches(spark: SparkSession, folder: str) -> DataFrame:
    """Live punches: the first file holding an employee, day and direction wins."""
    return _run(spark, folder).merged_punches


def normalize_clock(spark: SparkSession, folder: str) -> DataFrame:
    """Live punches with HH:MM clocks."""
    return _run(spark, folder).live_punches


def late_punches(spark: SparkSession, folder: str) -> DataFrame:
    """Live punches flagged late when a later day's roster arrived before them."""
    return _run(spark, folder).classified_punches.select(
        "employee_id", "work_date", "clock", "direction", "file_seq", "is_late"
    )


# Daily derivation, step by step.


def _derive(spark: SparkSession, folder: str, until: str) -> DataFrame:
    return _run(spark, folder).steps[until]


def seed_daily(spark: SparkSession, folder: str) -> DataFrame:
    """One attendance row per distinct roster row."""
    return _derive(spark, folder, "seed_daily")


def derive_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with calendar year and month."""
    return _derive(spark, folder, "derive_calendar")


def lookup_area(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with the reporting area of their cost centre."""
    return _derive(spark, folder, "lookup_area")


def blank_clocks_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with blank clocks as nulls."""
    return _derive(spark, folder, "blank_clocks_to_null")


def attach_clock_in(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with the day's first entry punch."""
    return _derive(spark, folder, "attach_clock_in")


def attach_clock_out(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with the day's last exit punch."""
    return _derive(spark, folder, "attach_clock_out")


def attach_clock_out_after_in(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with the day's last exit punch later than the entry."""
    run = _run(spark, folder)
    return punches.attach_clock_out(run.steps["attach_clock_in"], run.live_punches, require_after_in=True)


def classify_worker(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with their worker class."""
    return _derive(spark, folder, "classify_worker")


def lookup_absence(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with the dictionary reason of their absence code."""
    return _derive(spark, folder, "lookup_absence")


def mark_unexplained(spark: SparkSession, folder: str) -> DataFrame:
    """Rows without an absence code cleared of status."""
    return _derive(spark, folder, "mark_unexplained")


def mark_day_off(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with rostered days off marked."""
    return _derive(spark, folder, "mark_day_off")


def mark_union_duty(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with union duty marked."""
    return _derive(spark, folder, "mark_union_duty")


def presume_by_cost_center(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of presumed-present cost centres marked."""
    return _derive(spark, folder, "presume_by_cost_center")


def confirm_by_punch(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a clock-in marked present."""
    return _derive(spark, folder, "confirm_by_punch")


def presume_by_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Rows on the always-present rota marked present."""
    return _derive(spark, folder, "presume_by_schedule")


def presume_office_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Unexplained office staff at the office plants marked present."""
    return _derive(spark, folder, "presume_office_staff")


def lookup_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with the shift of their rota code."""
    return _derive(spark, folder, "lookup_shift")


def apply_shift_swaps(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with active shift swaps applied."""
    return _derive(spark, folder, "apply_shift_swaps")


def assign_day_off_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Rows working on a day-off rota put on shift one."""
    return _derive(spark, folder, "assign_day_off_shift")


def delegation_exemptions(spark: SparkSession, folder: str) -> DataFrame:
    """Employee-days exempt from guarded shift inference."""
    run = _run(spark, folder)
    return deleg.delegation_exemptions(run.steps["assign_day_off_shift"], run.refs.delegations)


def infer_actual_shift(spark: SparkSession, folder: str) -> DataFrame:
    """Rows moved to the shift their clock-in hour shows."""
    return _derive(spark, folder, "infer_actual_shift")


def override_plant_area(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with plant-specific area labels: the finished daily derivation."""
    return _derive(spark, folder, "override_plant_area")


def daily_attendance(spark: SparkSession, folder: str) -> DataFrame:
    """Every employee's daily presence, reason, shift and area, for all days at once."""
    return _run(spark, folder).steps["override_plant_area"]


def attendance_core(spark: SparkSession, folder: str) -> DataFrame:
    """Present or not, why, and on which shift."""
    run = _run(spark, folder)
    return attendance.attendance_core(run.roster, run.live_punches, run.refs)


# Repair of closed days.


def _history(run: FeedRun) -> DataFrame:
    """Attendance derived from on-time punches only."""
    return run.history


def restore_archived_clock_in(spark: SparkSession, folder: str) -> DataFrame:
    """History with clock-ins restored from archived entries."""
    run = _run(spark, folder)
    return hist.restore_archived_clock_in(_history(run), run.on_time_punches)


def backfill_clock_in(spark: SparkSession, folder: str) -> DataFrame:
    """History with late entries applied."""
    run = _run(spark, folder)
    return hist.backfill_clock_in(_history(run), run.late)


def close_overnight_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """History with overnight shifts closed by next-morning exits."""
    run = _run(spark, folder)
    return hist.close_overnight_shifts(_history(run), run.late, run.on_time_punches)


def backfill_clock_out(spark: SparkSession, folder: str) -> DataFrame:
    """History with late same-day exits applied."""
    run = _run(spark, folder)
    return hist.backfill_clock_out(_history(run), run.late)


def repair_history(spark: SparkSession, folder: str) -> DataFrame:
    """History repaired from late punches, entries before exits."""
    run = _run(spark, folder)
    from shiftbook.operators.rules import derive_calendar as calendar

    return hist.repair(calendar(_history(run)), run.late, run.on_time_punches)


# Periods, gates and tiers.


def reconcile_transfer(spark: SparkSession, folder: str) -> DataFrame:
    """The one-date gate of each roster file."""
    return _run(spark, folder).gate


def open_period(spark: SparkSession, folder: str) -> DataFrame:
    """Open day, outgoing day and the month table's month."""
    run = _run(spark, folder)
    from shiftbook.operators import timeline

    return timeline.open_period(run.gate, run.as_of)


def period_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Attendance rows per work date."""
    return tiers.period_row_counts(daily_attendance(spark, folder))


def roster_grain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Employee-days with more than one distinct roster row."""
    return tiers.roster_grain_violations(seed_daily(spark, folder))


def lookup_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lookup keys with conflicting rows."""
    run = _run(spark, folder)
    return lookups.lookup_key_conflicts(run.refs.area_map, run.refs.absence_codes, run.refs.schedule_codes)


def _roll(run: FeedRun) -> tuple[DataFrame, dict]:
    return run.rolled_history, run.period


def roll_day(spark: SparkSession, folder: str) -> DataFrame:
    """History in daily, month, year and snapshot tiers."""
    return _run(spark, folder).tiers


def close_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rows moved to the year table; none if a count differs from that of the months they leave."""
    run = _run(spark, folder)
    history, period = _roll(run)
    closed = tiers.close_month(history, period["open_day"], period["outgoing_day"])
    moved = materialize(closed, new_run_folder(spark, "close-month"), "moved")
    return tiers.checked_transfer(tiers.closing_rows(history, period["outgoing_day"]), moved)


def snapshot_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Closed days as they stood at close."""
    run = _run(spark, folder)
    history, period = _roll(run)
    return tiers.snapshot_daily(history, period["open_day"])


def _tier(rows: DataFrame, name: str) -> DataFrame:
    return rows.filter(F.col("tier") == name).select(*schemas.ATTENDANCE_COLUMNS)


def append_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The year table with the month table appended."""
    tiered = roll_day(spark, folder)
    return tiers.append_rows(_tier(tiered, "year"), _tier(tiered, "month"))


def delete_by_date(spark: SparkSession, folder: str) -> DataFrame:
    """History without the open day's rows."""
    run = _run(spark, folder)
    return tiers.delete_by_date(_history(run), "=", run.period["open_day"])


def replace_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The daily table after loading the open day."""
    run = _run(spark, folder)
    history, period = _roll(run)
    day = F.col("work_date")
    current = history.filter(day == F.lit(period["outgoing_day"]).cast("date"))
    incoming = history.filter(day == F.lit(period["open_day"]).cast("date"))
    return tiers.replace_snapshot(current, incoming)


def replace_day(spark: SparkSession, folder: str) -> DataFrame:
    """The month table with the outgoing day replaced."""
    run = _run(spark, folder)
    history, period = _roll(run)
    tiered = run.tiers
    daily = history.filter(F.col("work_date") == F.lit(period["outgoing_day"]).cast("date"))
    return tiers.replace_day(_tier(tiered, "month"), daily, period["outgoing_day"])


def expire_punches(spark: SparkSession, folder: str) -> DataFrame:
    """Live punches of the open day."""
    run = _run(spark, folder)
    return tiers.expire_punches(run.live_punches, run.period["open_day"])


def archive_punches(spark: SparkSession, folder: str) -> DataFrame:
    """The punch archive after archiving every punch not of the open day."""
    run = _run(spark, folder)
    empty = run.live_punches.limit(0)
    return tiers.archive_punches(empty, run.live_punches, run.period["open_day"])


def punch_housekeeping(spark: SparkSession, folder: str) -> DataFrame:
    """Archive and live store after housekeeping."""
    run = _run(spark, folder)
    empty = run.live_punches.limit(0)
    return tiers.punch_housekeeping(empty, run.live_punches, run.period["open_day"])


# Whole job.


def inbox_batch_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job into a fresh store under the shared work folder and return its tiers."""
    store_root = new_run_folder(spark, "inbox-batch")
    inbox_job.run_inbox_batch(spark, FeedRun(spark, folder).inputs, store_root)
    return inbox_job.stored_tiers(spark, store_root)


def attendance_changelog(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job into a fresh store and return which attendance rows each file added or removed."""
    store_root = new_run_folder(spark, "inbox-changes")
    inbox_job.run_inbox_batch(spark, FeedRun(spark, folder).inputs, store_root, log_changes=True)
    return inbox_job.stored_changes(spark, store_root)


# Reports on the stored attendance: daily, month and year rows with their repairs.


def site_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """People on each plant's premises, hour by hour."""
    run = _run(spark, folder)
    return stays.site_occupancy(stays.stays(run.staged_punches), run.passed_roster)


def rest_breaches(spark: SparkSession, folder: str) -> DataFrame:
    """Working days that left an employee less than eleven unbroken hours of rest."""
    return stays.rest_breaches(stays.stays(_run(spark, folder).staged_punches))


def staff_history(spark: SparkSession, folder: str) -> DataFrame:
    """From when to when each employee had which name, cost centre, worker type and plant."""
    return staff.staff_history(_run(spark, folder).passed_roster)


def lookup_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Roster codes that the lookups lack, with the employee-days affected."""
    run = _run(spark, folder)
    return staff.lookup_gaps(run.passed_roster, run.refs.area_map, run.refs.absence_codes, run.refs.schedule_codes)


# Per-file load reports.


def punch_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """What each new punch file contributed: lines loaded, punches that won their key, late ones, open day on arrival."""
    run = _run(spark, folder)
    files = run.routes.filter(F.col("kind") == "punch").select("path", "file_seq")
    loaded = run.staged_punches.groupBy("path").agg(F.count(F.lit(1)).alias("lines_loaded"))
    kept = run.classified_punches.groupBy("file_seq").agg(
        F.count(F.lit(1)).alias("punches_kept"), F.count(F.when(F.col("is_late"), 1)).alias("late_punches")
    )
    state = run.timeline.select("file_seq", "open_day")
    return (
        files.join(loaded, "path", "left")
        .join(kept, "file_seq", "left")
        .join(state, "file_seq", "left")
        .select(
            "path",
            F.col("file_seq").cast("int"),
            F.coalesce("lines_loaded", F.lit(0)).cast("bigint").alias("lines_loaded"),
            F.coalesce("punches_kept", F.lit(0)).cast("bigint").alias("punches_kept"),
            F.coalesce("late_punches", F.lit(0)).cast("bigint").alias("late_punches"),
            "open_day",
        )
    )


def roster_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """What each new roster file did: its gate, its day, rows seeded, and whether it opened a day or closed a month."""
    from shiftbook.operators import timeline

    run = _run(spark, folder)
    line = timeline.arrival_timeline(run.gate, run.last_seq + 1)
    before = line.select(
        "file_seq",
        F.col("open_day").alias("open_day_before"),
        F.col("month_year").alias("_y0"),
        F.col("month_month").alias("_m0"),
    )
    after = line.select(
        (F.col("file_seq") - 1).cast("int").alias("file_seq"),
        F.col("open_day").alias("open_day_after"),
        F.col("month_year").alias("_y1"),
        F.col("month_month").alias("_m1"),
    )
    joined = run.gate.join(before, "file_seq", "left").join(after, "file_seq", "left")
    opens = F.col("ok") & (F.col("open_day_before").isNull() | (F.col("period") > F.col("open_day_before")))
    closes = F.col("ok") & F.col("_y0").isNotNull() & ((F.col("_y1") != F.col("_y0")) | (F.col("_m1") != F.col("_m0")))
    return joined.select(
        "path",
        "file_seq",
        "period",
        "ok",
        F.col("copied").alias("rows_seeded"),
        "open_day_before",
        F.coalesce(opens, F.lit(False)).alias("opens_day"),
        F.coalesce(closes, F.lit(False)).alias("closes_month"),
    )
