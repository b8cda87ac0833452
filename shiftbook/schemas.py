"""Fixed schemas of the engine's tables and the column order of each."""

from __future__ import annotations

from pyspark.sql import types as T

# The twenty columns of an attendance row, in stored order.
ATTENDANCE_COLUMNS = [
    "employee_id",
    "full_name",
    "cost_center",
    "worker_type",
    "schedule_code",
    "absence_code",
    "clock_in",
    "clock_out",
    "month",
    "year",
    "shift",
    "area",
    "presence",
    "reason",
    "worker_class",
    "plant",
    "work_date",
    "shift_note",
    "swap_quantity",
    "area_code",
]

ATTENDANCE = T.StructType(
    [
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("cost_center", T.StringType()),
        T.StructField("worker_type", T.StringType()),
        T.StructField("schedule_code", T.StringType()),
        T.StructField("absence_code", T.StringType()),
        T.StructField("clock_in", T.StringType()),
        T.StructField("clock_out", T.StringType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("shift", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("presence", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("worker_class", T.StringType()),
        T.StructField("plant", T.StringType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("shift_note", T.StringType()),
        T.StructField("swap_quantity", T.IntegerType()),
        T.StructField("area_code", T.StringType()),
    ]
)

# Columns a roster line contributes to an attendance row.
ROSTER_FIELDS = [
    "employee_id",
    "full_name",
    "cost_center",
    "worker_type",
    "schedule_code",
    "work_date",
    "plant",
    "absence_code",
]

ROSTER = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("file_seq", T.IntegerType()),
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("cost_center", T.StringType()),
        T.StructField("worker_type", T.StringType()),
        T.StructField("schedule_code", T.StringType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("absence_code", T.StringType()),
        T.StructField("plant", T.StringType()),
    ]
)

STAGED_PUNCH = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("file_seq", T.IntegerType()),
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("clock", T.StringType()),
        T.StructField("direction", T.IntegerType()),
    ]
)

# A merged punch: one badge event kept in the live store.
PUNCH_COLUMNS = ["employee_id", "work_date", "year", "month", "clock", "direction", "file_seq"]

PUNCH = T.StructType(
    [
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("work_date", T.DateType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("clock", T.StringType()),
        T.StructField("direction", T.IntegerType()),
        T.StructField("file_seq", T.IntegerType()),
    ]
)

REJECT = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("file_seq", T.IntegerType()),
        T.StructField("content", T.BinaryType()),
        T.StructField("reason", T.StringType()),
    ]
)

LEDGER_COLUMNS = ["path", "modified_at", "lines_total", "lines_loaded", "loaded_at", "file_seq"]

LEDGER = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("lines_total", T.LongType()),
        T.StructField("lines_loaded", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
        T.StructField("file_seq", T.IntegerType()),
    ]
)

FEED_FILES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("raw", T.BinaryType()),
    ]
)

LOAD_LEDGER = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("lines_total", T.LongType()),
        T.StructField("lines_loaded", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

AREA_MAP = T.StructType(
    [
        T.StructField("cost_center", T.StringType()),
        T.StructField("area", T.StringType()),
        T.StructField("area_code", T.StringType()),
    ]
)

ABSENCE_CODES = T.StructType(
    [
        T.StructField("absence_code", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("presence", T.StringType()),
    ]
)

SCHEDULE_CODES = T.StructType(
    [
        T.StructField("schedule_code", T.StringType()),
        T.StructField("shift", T.StringType()),
    ]
)

DELEGATIONS = T.StructType(
    [
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("kind", T.StringType()),
        T.StructField("swap_shift", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit", T.StringType()),
        T.StructField("previous_unit", T.StringType()),
    ]
)

TIERS = ("daily", "month", "year", "snapshot")


def attendance_with_tier() -> T.StructType:
    """Attendance schema plus the tier column of the stored history."""
    return T.StructType(list(ATTENDANCE.fields) + [T.StructField("tier", T.StringType())])
