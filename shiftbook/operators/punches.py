"""Badge punches: merge staged punches into the live store and attach clocks to attendance rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook import codes, schemas
from shiftbook.functions.clocks import hhmm
from shiftbook.functions.joins import left_update

PUNCH_KEY = ["employee_id", "work_date", "direction"]


def merge_new_punches(staged: DataFrame) -> DataFrame:
    """Live punches: per (employee, date, direction) only the earliest file holding it counts.

    All distinct punches of the winning file are kept; later files never add
    to or replace a key. The winner per key is found by a partial aggregation
    (so a hot key is combined map-side) and the punches are matched back on
    the key plus the winning file_seq, which spreads one key's rows by file.
    """
    punches = staged.select(*schemas.PUNCH_COLUMNS).distinct()
    # Counting distinct punches keeps the distinct under the aggregate, so both
    # sides of the match read the same shuffle of distinct punches.
    winners = punches.groupBy(*PUNCH_KEY).agg(F.min("file_seq").alias("file_seq"), F.count(F.lit(1)).alias("_n"))
    return punches.join(winners.drop("_n"), PUNCH_KEY + ["file_seq"], "left_semi").select(*schemas.PUNCH_COLUMNS)


def normalize_clock(df: DataFrame, column: str = "clock") -> DataFrame:
    """Rewrite ``column`` as HH:MM text, restoring leading zeros ('545' -> '05:45')."""
    return df.withColumn(column, hhmm(F.col(column)))


def day_clocks(punches: DataFrame, apart: tuple[str, ...] = ()) -> DataFrame:
    """Per (employee, date) and value of the columns ``apart``: earliest entry clock and latest exit clock."""
    return punches.groupBy("employee_id", "work_date", *apart).agg(
        F.min(F.when(F.col("direction") == 0, F.col("clock"))).alias("first_in"),
        F.max(F.when(F.col("direction") == 1, F.col("clock"))).alias("last_out"),
    )


def _mark_present() -> dict:
    return {
        "presence": F.lit(codes.PRESENT),
        "reason": F.lit(codes.PRESENT_REASON),
        "absence_code": F.lit(codes.PRESENT_CODE),
    }


def attach_clock_in(rows: DataFrame, punches: DataFrame) -> DataFrame:
    """Fill an empty clock_in from the day's earliest entry punch and mark the row present."""
    clocks = day_clocks(punches).filter(F.col("first_in").isNotNull()).select("employee_id", "work_date", "first_in")
    empty = F.col("clock_in").isNull() | (F.col("clock_in") == "")
    return left_update(
        rows,
        clocks,
        ["employee_id", "work_date"],
        {"clock_in": F.col("u_first_in"), **_mark_present()},
        condition=empty,
    )


def attach_clock_out(rows: DataFrame, punches: DataFrame, require_after_in: bool = False) -> DataFrame:
    """Set clock_out of rows with a clock_in from the day's latest exit punch.

    By default the latest exit is taken even when it is earlier than the entry
    (a night worker's morning exit lands on the evening row). With
    ``require_after_in`` only exits later than clock_in count; the latest
    exit overall is later than clock_in exactly when any exit is, so the same
    per-day aggregate serves both.
    """
    clocks = day_clocks(punches).filter(F.col("last_out").isNotNull()).select("employee_id", "work_date", "last_out")
    condition = F.col("clock_in").isNotNull()
    if require_after_in:
        condition = condition & (F.col("u_last_out") > F.col("clock_in"))
    return left_update(
        rows, clocks, ["employee_id", "work_date"], {"clock_out": F.col("u_last_out")}, condition=condition
    )


def attach_day_clocks(
    rows: DataFrame, punches: DataFrame, require_after_in: bool = False, apart: tuple[str, ...] = ()
) -> DataFrame:
    """``attach_clock_in`` then ``attach_clock_out`` through one join of the per-day clocks."""
    clocks = day_clocks(punches, apart)
    joined = rows.join(clocks.withColumnsRenamed({"first_in": "_first_in", "last_out": "_last_out"}),
                       ["employee_id", "work_date", *apart], "left")
    joined = joined.withColumn(
        "_fill_in", (F.col("clock_in").isNull() | (F.col("clock_in") == "")) & F.col("_first_in").isNotNull()
    )
    fill_in = F.col("_fill_in")
    joined = joined.withColumns(
        {
            "clock_in": F.when(fill_in, F.col("_first_in")).otherwise(F.col("clock_in")),
            **{c: F.when(fill_in, v).otherwise(F.col(c)) for c, v in _mark_present().items()},
        }
    )
    take_out = F.col("clock_in").isNotNull() & F.col("_last_out").isNotNull()
    if require_after_in:
        take_out = take_out & (F.col("_last_out") > F.col("clock_in"))
    joined = joined.withColumn("clock_out", F.when(take_out, F.col("_last_out")).otherwise(F.col("clock_out")))
    return joined.select(*rows.columns)
