"""Punch export lines: parse into typed badge punches, quarantine the rest.

Layout (0-based bytes): 0-6 reader (ignored), 7-11 employee number, 12
ignored, 13-14 year YY (20YY), 15-16 month, 17-18 day, 19-22 clock HHMM,
23-24 direction (00 in, 01 out). Bytes from 25 on are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook import codes
from shiftbook.functions.fields import calendar_date, digits, digits_at, field, to_int

PUNCH_OUTPUT = ["path", "line_no", "file_seq", "employee_id", "work_date", "year", "month", "clock", "direction"]
REJECT_OUTPUT = ["path", "line_no", "file_seq", "content", "reason"]


def punch_date(content: Column) -> Column:
    """The day of a punch line, or null when no such date exists."""
    return calendar_date(F.concat(F.lit("20"), digits(content, 13, 2)), digits(content, 15, 2), digits(content, 17, 2))


def punch_columns(content: Column, work_date: Column | None = None) -> dict[str, Column]:
    """The typed fields of a punch line and its reject ``reason`` (null when valid), by output name.

    ``work_date`` is a column that holds ``punch_date`` already.
    """
    n = F.length(content)
    work_date = punch_date(content) if work_date is None else work_date
    # Digits are checked first, so the two-digit hour and minute compare as text.
    reason = (
        F.when(n < codes.PUNCH_MIN_BYTES, F.lit("short"))
        .when(~digits_at(content, [(7, 5), (13, 12)]), F.lit("bad_number"))
        .when(work_date.isNull(), F.lit("bad_date"))
        .when((digits(content, 19, 2) > "23") | (digits(content, 21, 2) > "59"), F.lit("bad_clock"))
    )
    return {
        "reason": reason,
        "employee_id": to_int(digits(content, 7, 5)),
        "work_date": work_date,
        "year": F.year(work_date),
        "month": F.month(work_date),
        "clock": field(content, 19, 4),
        "direction": to_int(digits(content, 23, 2)),
    }


def parse_punch_lines(lines: DataFrame) -> DataFrame:
    """Every loadable punch line with its typed fields and ``reason`` (null when valid)."""
    columns = punch_columns(F.col("content"))
    return lines.select("path", "line_no", "file_seq", "content", *[v.alias(k) for k, v in columns.items()])


def valid_punches(parsed: DataFrame) -> DataFrame:
    """Accepted punch lines, repeats kept."""
    return parsed.filter(F.col("reason").isNull()).select(*PUNCH_OUTPUT)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantined lines with the first reason that applies."""
    return parsed.filter(F.col("reason").isNotNull()).select(*REJECT_OUTPUT)
