"""DuckDB reference SQL for the inbox and punch-ingest queries.

The shared steps live in ``inbox_files.sql`` and ``punch_lines.sql`` beside
this module; each query below selects its result from them. They state what
the Spark queries of the same name return, over the input tables registered
as views under their names.
"""

from __future__ import annotations

import re
from pathlib import Path

from shiftbook import codes

_HERE = Path(__file__).parent


def _charset_list(charset: str) -> str:
    """A DuckDB list of the 256 characters of a single-byte charset, indexed by byte value + 1."""
    chars = [bytes([b]).decode(charset, errors="replace") for b in range(256)]
    return "[" + ", ".join(f"chr({ord(c)})" for c in chars) + "]"


def _latin1(hex_text: str) -> str:
    """Hex text of bytes -> the ISO-8859-1 string of those bytes ('' when empty)."""
    return (
        f"coalesce(list_aggregate(list_transform(regexp_extract_all({hex_text}, '..'), "
        f"lambda x: chr(('0x' || x)::INTEGER)), 'string_agg', ''), '')"
    )


def _recode(latin1_text: str, charset: str) -> str:
    """Re-read an ISO-8859-1 string's bytes in another single-byte charset."""
    table = _charset_list(charset)
    return (
        f"(CASE WHEN {latin1_text} = '' THEN '' ELSE list_aggregate(list_transform(string_split({latin1_text}, ''), "
        f"lambda c: {table}[ord(c) + 1]), 'string_agg', '') END)"
    )


def _fill(text: str) -> str:
    text = re.sub(r"\{latin1:([^{}]*?\))\}", lambda m: _latin1(m.group(1)), text)
    text = re.sub(r"\{surname:(coalesce\([^{}]*?\))\}", lambda m: _recode(m.group(1), codes.SURNAME_CHARSET), text)
    text = re.sub(r"\{first_name:(coalesce\([^{}]*?\))\}", lambda m: _recode(m.group(1), codes.FIRST_NAME_CHARSET), text)
    return text


def _steps(*names: str) -> str:
    parts = []
    for name in names:
        text = (_HERE / f"{name}.sql").read_text()
        parts.append(_fill("\n".join(line for line in text.splitlines() if not line.startswith("--"))))
    return "WITH " + ",\n".join(parts)


INBOX = ("inbox_files",)
PUNCHES = ("inbox_files", "punch_lines")
ROSTERS = ("inbox_files", "roster_lines")
DERIVED = ("inbox_files", "punch_lines", "roster_lines", "../plans/daily_attendance")

ATTENDANCE = (
    "employee_id, full_name, cost_center, worker_type, schedule_code, absence_code, clock_in, clock_out, month, year, "
    "shift, area, presence, reason, worker_class, plant, work_date, shift_note, swap_quantity, area_code"
)

# Query name -> the step of the derivation it returns.
DERIVATION_STEPS = {
    "seed_daily": "s_seed",
    "derive_calendar": "s_calendar",
    "lookup_area": "s_area",
    "blank_clocks_to_null": "s_blank",
    "attach_clock_in": "s_in",
    "attach_clock_out": "s_out",
    "classify_worker": "s_class",
    "lookup_absence": "s_absence",
    "mark_unexplained": "r1",
    "mark_day_off": "r2",
    "mark_union_duty": "r3",
    "presume_by_cost_center": "r4",
    "confirm_by_punch": "r5",
    "presume_by_schedule": "r6",
    "presume_office_staff": "r7",
    "lookup_shift": "s_shift",
    "apply_shift_swaps": "s_swap",
    "assign_day_off_shift": "r8",
    "infer_actual_shift": "r9",
    "override_plant_area": "r10",
    "daily_attendance": "r10",
}

FINAL = {
    "file_manifest": (INBOX, "SELECT path, modified_at, size_bytes, file_seq FROM manifest"),
    "new_files": (INBOX, "SELECT path, modified_at, size_bytes, file_seq FROM new_files"),
    "read_lines": (INBOX, "SELECT path, file_seq, line_no, content, skipped FROM lines"),
    "route_files": (INBOX, "SELECT path, file_seq, kind FROM routes"),
    "ingest_punches": (PUNCHES, "SELECT * FROM punches"),
    "punch_rejects": (PUNCHES, "SELECT path, line_no, file_seq, content, reason FROM punch_parsed WHERE reason IS NOT NULL"),
    "merge_new_punches": (PUNCHES, "SELECT * FROM merged"),
    "ingest_roster": (ROSTERS, "SELECT * FROM roster"),
    "roster_rejects": (ROSTERS, "SELECT path, line_no, file_seq, content, reason FROM roster_parsed WHERE reason IS NOT NULL"),
    "clean_names": (ROSTERS, "SELECT path, line_no, full_name FROM roster"),
    "default_absence_code": (ROSTERS, "SELECT path, line_no, absence_code FROM roster"),
    "reconcile_transfer": (ROSTERS, "SELECT path, CAST(file_seq AS INTEGER) AS file_seq, period, copied, expected, ok FROM gate"),
    "roster_grain_violations": (
        ROSTERS,
        "SELECT employee_id, work_date, count(*) AS rows FROM seeded GROUP BY employee_id, work_date HAVING count(*) > 1",
    ),
    "normalize_clock": (
        PUNCHES,
        "SELECT employee_id, work_date, year, month, substr(clock, 1, 2) || ':' || substr(clock, 3, 2) AS clock, "
        "direction, file_seq FROM merged",
    ),
}

# Arrival order: a punch is late when a passing roster of a later day arrived before its file;
# the open period is read over the passing rosters, with the newest file's day when there are none.
ARRIVALS = """
classified AS (
    SELECT m.employee_id, m.work_date, m.year, m.month, substr(m.clock, 1, 2) || ':' || substr(m.clock, 3, 2) AS clock,
           m.direction, m.file_seq,
           EXISTS (SELECT 1 FROM gate g WHERE g.ok AND g.file_seq < m.file_seq AND g.period > m.work_date) AS is_late
    FROM merged m
),
open_days AS (SELECT DISTINCT period FROM gate WHERE ok),
period_raw AS (
    SELECT coalesce((SELECT max(period) FROM open_days), (SELECT CAST(max(modified_at) AS DATE) FROM feed_files)) AS open_day,
           (SELECT max(period) FROM open_days WHERE period < (SELECT max(period) FROM open_days)) AS outgoing_day
),
period AS (
    SELECT open_day, outgoing_day,
           CAST(year(coalesce(outgoing_day, open_day)) AS INTEGER) AS month_year,
           CAST(month(coalesce(outgoing_day, open_day)) AS INTEGER) AS month_month
    FROM period_raw
)"""

# The minimal slice: seed, clocks, absence dictionary, no-code clearing, days off, punch confirmation, rota shift.
CORE = """
c_abs AS (
    SELECT * EXCLUDE (k_reason, k_presence, hit) REPLACE (CASE WHEN hit THEN k_reason ELSE reason END AS reason,
                                                          CASE WHEN hit THEN k_presence ELSE presence END AS presence)
    FROM (SELECT s.*, k.reason AS k_reason, k.presence AS k_presence,
                 coalesce(s.absence_code <> '0' AND k.absence_code IS NOT NULL, false) AS hit
          FROM s_out s LEFT JOIN reasons k ON s.absence_code = k.absence_code)
),
c_r1 AS (
    SELECT * REPLACE (CASE WHEN absence_code = '0' THEN NULL ELSE presence END AS presence,
                      CASE WHEN absence_code = '0' THEN NULL ELSE reason END AS reason) FROM c_abs
),
c_r2 AS (
    SELECT * EXCLUDE (f) REPLACE (CASE WHEN f THEN 'W' ELSE presence END AS presence, CASE WHEN f THEN 'Z_WOLNE' ELSE reason END AS reason,
                                  CASE WHEN f THEN '1' ELSE shift END AS shift, CASE WHEN f THEN '703' ELSE absence_code END AS absence_code)
    FROM (SELECT *, coalesce(schedule_code IN ('900', '901', '902') AND clock_in IS NULL AND absence_code = '0', false) AS f FROM c_r1)
),
c_r5 AS (
    SELECT * REPLACE (CASE WHEN clock_in IS NOT NULL THEN 'O' ELSE presence END AS presence,
                      CASE WHEN clock_in IS NOT NULL THEN 'Obecny' ELSE reason END AS reason,
                      CASE WHEN clock_in IS NOT NULL THEN '700' ELSE absence_code END AS absence_code) FROM c_r2
),
c_shift AS (
    SELECT s.* REPLACE (CASE WHEN s.shift_note IS NULL AND k.schedule_code IS NOT NULL THEN k.shift ELSE s.shift END AS shift)
    FROM c_r5 s LEFT JOIN shifts k ON s.schedule_code = k.schedule_code
)"""

LOOKUP_KEY_CONFLICTS = """
SELECT 'area_map' AS lookup, cost_center AS key_value, count(*) AS rows
FROM (SELECT DISTINCT * FROM area_map) GROUP BY cost_center HAVING count(*) > 1
UNION ALL
SELECT 'absence_codes', absence_code, count(*)
FROM (SELECT DISTINCT * FROM absence_codes) GROUP BY absence_code HAVING count(*) > 1
UNION ALL
SELECT 'schedule_codes', schedule_code, count(*)
FROM (SELECT DISTINCT * FROM schedule_codes) GROUP BY schedule_code HAVING count(*) > 1
"""


def _chain(prefix: str, roster_filter: str) -> str:
    """The derivation's step chain again, with names prefixed, over on-time punches and the filtered roster rows."""
    text = (_HERE / "../plans/daily_attendance.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.startswith("--"))
    names = re.findall(r"^(\w+) AS \(", text, flags=re.M) + ["seeded", "merged"]
    for name in sorted(set(names), key=len, reverse=True):
        text = re.sub(rf"\b{name}\b", prefix + name, text)
    sources = f"""{prefix}seeded AS (
    SELECT DISTINCT employee_id, full_name, cost_center, worker_type, schedule_code, work_date, plant, absence_code
    FROM roster WHERE {roster_filter}
),
{prefix}merged AS (
    SELECT employee_id, work_date, year, month, replace(clock, ':', '') AS clock, direction, file_seq
    FROM classified WHERE NOT is_late
),
"""
    return sources + text


def _rolled_history() -> str:
    """The chain over gated roster rows and on-time punches (names prefixed ``h_``)."""
    return _chain("h_", "path IN (SELECT path FROM gate WHERE ok)")


# Repairs of the history derived from on-time punches (chain prefixed ``o_``): late = late punches,
# archive = on-time punches; each punch counts for its own day and, as an exit before 10:00, for the day before.
REPAIR_CLOCKS = """
repair_clocks AS (
    SELECT employee_id, key_date AS work_date,
           min(clock) FILTER (WHERE NOT is_late AND role = 0 AND direction = 0) AS archive_first_in,
           min(clock) FILTER (WHERE is_late AND role = 0 AND direction = 0) AS late_first_in,
           max(clock) FILTER (WHERE is_late AND role = 0 AND direction = 1) AS late_last_out,
           min(clock) FILTER (WHERE is_late AND role = 1) AS late_morning_out,
           min(clock) FILTER (WHERE NOT is_late AND role = 1) AS archive_morning_out
    FROM (
        SELECT *, 0 AS role, work_date AS key_date FROM classified
        UNION ALL
        SELECT *, 1 AS role, CAST(work_date - INTERVAL 1 DAY AS DATE) AS key_date FROM classified
        WHERE direction = 1 AND clock < '10:00'
    )
    GROUP BY employee_id, key_date
),
hist AS (
    SELECT h.*, c.archive_first_in, c.late_first_in, c.late_last_out, c.late_morning_out, c.archive_morning_out
    FROM o_r10 h LEFT JOIN repair_clocks c ON h.employee_id = c.employee_id AND h.work_date = c.work_date
),
restored AS (
    SELECT * REPLACE (coalesce(archive_first_in, clock_in) AS clock_in) FROM hist
),
backfilled_in AS (
    SELECT * REPLACE (coalesce(late_first_in, clock_in) AS clock_in,
                      CASE WHEN late_first_in IS NOT NULL THEN '700' ELSE absence_code END AS absence_code,
                      CASE WHEN late_first_in IS NOT NULL THEN 'O' ELSE presence END AS presence)
    FROM {source}
),
overnight AS (
    SELECT * REPLACE (CASE WHEN clock_in IS NOT NULL AND clock_out IS NULL
                           THEN coalesce(late_morning_out, archive_morning_out) ELSE clock_out END AS clock_out)
    FROM {overnight_source}
),
backfilled_out AS (
    SELECT * REPLACE (CASE WHEN f THEN late_last_out ELSE clock_out END AS clock_out,
                      CASE WHEN f THEN '700' ELSE absence_code END AS absence_code,
                      CASE WHEN f THEN 'O' ELSE presence END AS presence)
    FROM (SELECT *, coalesce(clock_in IS NOT NULL AND clock_out IS NULL AND late_last_out IS NOT NULL, false) AS f
          FROM {out_source})
)"""


TIERS = """
tiered AS (
    SELECT {columns},
           CASE WHEN work_date = (SELECT open_day FROM period) THEN 'daily'
                WHEN work_date < (SELECT open_day FROM period)
                     AND year(work_date) = (SELECT year(outgoing_day) FROM period)
                     AND month(work_date) = (SELECT month(outgoing_day) FROM period) THEN 'month'
                WHEN work_date < (SELECT open_day FROM period) THEN 'year' END AS tier
    FROM h_r10
    UNION ALL
    SELECT {columns}, 'snapshot' FROM h_r10 WHERE work_date < (SELECT open_day FROM period)
)"""


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL stating its result."""
    out = {name: _steps(*steps) + "\n" + final for name, (steps, final) in FINAL.items()}
    derived = _steps(*DERIVED)
    for name, step in DERIVATION_STEPS.items():
        out[name] = derived + f"\nSELECT {ATTENDANCE} FROM {step}"
    out["delegation_exemptions"] = derived + "\nSELECT employee_id, work_date FROM exemptions"
    out["period_row_counts"] = derived + "\nSELECT work_date, count(*) AS rows FROM r10 GROUP BY work_date"
    arrivals = _steps(*DERIVED) + ",\n" + ARRIVALS
    out["late_punches"] = arrivals + "\nSELECT employee_id, work_date, clock, direction, file_seq, is_late FROM classified"
    out["open_period"] = arrivals + "\nSELECT open_day, outgoing_day, month_year, month_month FROM period"
    out["expire_punches"] = arrivals + (
        "\nSELECT employee_id, work_date, year, month, clock, direction, file_seq FROM classified"
        " WHERE work_date = (SELECT open_day FROM period)"
    )
    out["archive_punches"] = arrivals + (
        "\nSELECT DISTINCT employee_id, work_date, year, month, clock, direction FROM classified"
        " WHERE work_date IS DISTINCT FROM (SELECT open_day FROM period)"
    )
    rolled = arrivals + ",\n" + _rolled_history() + ",\n" + TIERS.format(columns=ATTENDANCE)
    out["roll_day"] = rolled + f"\nSELECT {ATTENDANCE}, tier FROM tiered WHERE tier IS NOT NULL"
    out["close_month"] = rolled + f"\nSELECT {ATTENDANCE} FROM tiered WHERE tier = 'year'"
    out["snapshot_daily"] = rolled + f"\nSELECT {ATTENDANCE} FROM tiered WHERE tier = 'snapshot'"
    out["append_rows"] = rolled + f"\nSELECT {ATTENDANCE} FROM tiered WHERE tier IN ('year', 'month')"
    history = arrivals + ",\n" + _chain("o_", "true")
    single = {
        "restore_archived_clock_in": ("hist", "hist", "hist", "restored"),
        "backfill_clock_in": ("hist", "hist", "hist", "backfilled_in"),
        "close_overnight_shifts": ("hist", "hist", "hist", "overnight"),
        "backfill_clock_out": ("hist", "hist", "hist", "backfilled_out"),
        "repair_history": ("restored", "backfilled_in", "overnight", "backfilled_out"),
    }
    for name, (source, overnight_source, out_source, final) in single.items():
        repairs = REPAIR_CLOCKS.format(source=source, overnight_source=overnight_source, out_source=out_source)
        out[name] = history + ",\n" + repairs + f"\nSELECT {ATTENDANCE} FROM {final}"
    out["delete_by_date"] = history + f"\nSELECT {ATTENDANCE} FROM o_r10 WHERE work_date IS DISTINCT FROM (SELECT open_day FROM period)"
    out["attach_clock_out_after_in"] = derived + f"""
SELECT {ATTENDANCE} FROM (
    SELECT s.* REPLACE (CASE WHEN s.clock_in IS NOT NULL AND c.last_out > s.clock_in THEN c.last_out ELSE s.clock_out END AS clock_out)
    FROM s_in s LEFT JOIN day_clocks c ON s.employee_id = c.employee_id AND s.work_date = c.work_date
)"""
    out["attendance_core"] = derived + ",\n" + CORE + (
        "\nSELECT employee_id, work_date, schedule_code, absence_code, clock_in, clock_out, presence, reason, shift FROM c_shift"
    )
    out["replace_snapshot"] = rolled + f"\nSELECT {ATTENDANCE} FROM h_r10 WHERE work_date = (SELECT open_day FROM period)"
    out["replace_day"] = rolled + f"\nSELECT {ATTENDANCE} FROM tiered WHERE tier = 'month'"
    out["punch_housekeeping"] = arrivals + (
        "\nSELECT DISTINCT employee_id, work_date, year, month, clock, direction, CAST(NULL AS INTEGER) AS file_seq,"
        " 'archive' AS store FROM classified WHERE work_date IS DISTINCT FROM (SELECT open_day FROM period)"
        "\nUNION ALL SELECT employee_id, work_date, year, month, clock, direction, file_seq, 'live' FROM classified"
        " WHERE work_date = (SELECT open_day FROM period)"
    )
    # The file-stream ingest and live store must equal the batch results over the same files.
    out["punch_stream_ingest"] = out["ingest_punches"]
    out["roster_stream_ingest"] = out["ingest_roster"]
    out["live_punches_stream"] = out["expire_punches"]
    out["lookup_key_conflicts"] = LOOKUP_KEY_CONFLICTS
    return out
