"""Dictionary lookups: reporting area, absence reason and shift of a rota code.

Each dictionary is reduced to one row per key first (the greatest value tuple
in code-point order, nulls lowest), then joined with UPDATE-from-JOIN
semantics: matched rows take the dictionary's values, nulls included, and
unmatched rows keep theirs. Dictionaries are small and fixed: Spark
broadcasts the reduced side when its measured size is under the broadcast
threshold and shuffles it otherwise, so no row of the attendance side moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook import codes
from shiftbook.functions.joins import left_update
from shiftbook.functions.ordering import greatest_per_key


def area_by_cost_center(area_map: DataFrame) -> DataFrame:
    return greatest_per_key(area_map, ["cost_center"], ["area", "area_code"])


def absence_by_code(absence_codes: DataFrame) -> DataFrame:
    return greatest_per_key(absence_codes, ["absence_code"], ["reason", "presence"])


def shift_by_schedule(schedule_codes: DataFrame) -> DataFrame:
    return greatest_per_key(schedule_codes, ["schedule_code"], ["shift"])


def lookup_area(rows: DataFrame, area_map: DataFrame) -> DataFrame:
    """Set area and area_code from the row's exact cost_center."""
    areas = area_by_cost_center(area_map)
    return left_update(rows, areas, ["cost_center"], {"area": F.col("u_area"), "area_code": F.col("u_area_code")})


def lookup_absence(rows: DataFrame, absence_codes: DataFrame) -> DataFrame:
    """Set reason and presence from the dictionary for rows with a recorded absence code."""
    reasons = absence_by_code(absence_codes)
    return left_update(
        rows,
        reasons,
        ["absence_code"],
        {"reason": F.col("u_reason"), "presence": F.col("u_presence")},
        condition=F.col("absence_code") != codes.NO_ABSENCE,
    )


def lookup_shift(rows: DataFrame, schedule_codes: DataFrame) -> DataFrame:
    """Set the shift of the row's rota code when the row has no shift note."""
    shifts = shift_by_schedule(schedule_codes)
    return left_update(
        rows, shifts, ["schedule_code"], {"shift": F.col("u_shift")}, condition=F.col("shift_note").isNull()
    )


def lookup_key_conflicts(area_map: DataFrame, absence_codes: DataFrame, schedule_codes: DataFrame) -> DataFrame:
    """Lookup keys holding more than one distinct row, with the number of distinct rows."""

    def conflicts(df: DataFrame, name: str, key: str) -> DataFrame:
        return (
            df.distinct()
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1)
            .select(F.lit(name).alias("lookup"), F.col(key).alias("key_value"), F.col("rows").cast("bigint"))
        )

    return (
        conflicts(area_map, "area_map", "cost_center")
        .unionByName(conflicts(absence_codes, "absence_codes", "absence_code"))
        .unionByName(conflicts(schedule_codes, "schedule_codes", "schedule_code"))
    )
