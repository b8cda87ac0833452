"""Roster lines: parse into typed roster rows, quarantine the rest.

Layout (0-based bytes): 0-4 employee number, 6-35 name (surname in CP1250, a
space, first name(s) in ISO-8859-2, blank padded), 37-42 cost centre, 44
worker type, 46-48 absence code (blank = none), 50-59 date DD.MM.YYYY with
any separator, 61-63 schedule code, 65-67 plant. Bytes from 68 on are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook import codes
from shiftbook.functions.charsets import recode
from shiftbook.functions.fields import all_digits, calendar_date, digits, digits_at, field, to_int

ROSTER_OUTPUT = [
    "path",
    "line_no",
    "file_seq",
    "employee_id",
    "full_name",
    "cost_center",
    "worker_type",
    "schedule_code",
    "work_date",
    "absence_code",
    "plant",
]


def clean_name(
    content: Column,
    surname_charset: str = codes.SURNAME_CHARSET,
    first_name_charset: str = codes.FIRST_NAME_CHARSET,
) -> Column:
    """Full name from the 30-byte name field of a line.

    The field is split at every single space (empty pieces kept): piece 0 is
    the surname in ``surname_charset``, piece 1 the first name in
    ``first_name_charset`` ('' when absent); further pieces are dropped.
    Apostrophes become spaces; the result is right-trimmed.
    """
    # The space added ends the surname when the field holds none, so there is always a piece 1.
    two = F.substring_index(F.concat(field(content, 6, 30), F.lit(" ")), " ", 2)
    surname = recode(F.substring_index(two, " ", 1), surname_charset, {"'": " "})
    first = recode(F.substring_index(two, " ", -1), first_name_charset, {"'": " "})
    return F.rtrim(F.concat(surname, F.lit(" "), first))


def absence_code(content: Column) -> Column:
    """Absence code: the trimmed digits as written, or '0' (no absence) for anything else."""
    code = F.trim(field(content, 46, 3))
    return F.when(all_digits(code), code).otherwise(F.lit(codes.NO_ABSENCE))


def roster_date(content: Column) -> Column:
    """The day of a roster line, or null when no such date exists."""
    day, month, year = digits(content, 50, 2), digits(content, 53, 2), digits(content, 56, 4)
    return F.when(digits_at(content, [(50, 2), (53, 2), (56, 4)]), calendar_date(year, month, day))


def roster_columns(content: Column, work_date: Column | None = None) -> dict[str, Column]:
    """The typed fields of a roster line and its reject ``reason`` (null when valid), by output name.

    ``work_date`` is a column that holds ``roster_date`` already.
    """
    n = F.length(content)
    work_date = roster_date(content) if work_date is None else work_date
    reason = (
        F.when(n < codes.ROSTER_MIN_BYTES, F.lit("short"))
        .when(~digits_at(content, [(0, 5)]), F.lit("bad_number"))
        .when(work_date.isNull(), F.lit("bad_date"))
    )
    return {
        "reason": reason,
        "employee_id": to_int(digits(content, 0, 5)),
        "full_name": clean_name(content),
        "cost_center": F.rtrim(field(content, 37, 6)),
        "worker_type": F.rtrim(field(content, 44, 1)),
        "schedule_code": F.rtrim(field(content, 61, 3)),
        "work_date": work_date,
        "absence_code": absence_code(content),
        "plant": F.rtrim(field(content, 65, 3)),
    }


def parse_roster_lines(lines: DataFrame) -> DataFrame:
    """Every loadable roster line with its typed fields and ``reason`` (null when valid)."""
    columns = roster_columns(F.col("content"))
    return lines.select("path", "line_no", "file_seq", "content", *[v.alias(k) for k, v in columns.items()])


def valid_roster(parsed: DataFrame) -> DataFrame:
    """Accepted roster lines, one row per line, repeats kept."""
    return parsed.filter(F.col("reason").isNull()).select(*ROSTER_OUTPUT)


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Quarantined roster lines with the first reason that applies."""
    return parsed.filter(F.col("reason").isNotNull()).select("path", "line_no", "file_seq", "content", "reason")
