"""Delegations: shift swaps and the postings that exempt staff from shift inference.

A delegation covers the days from valid_from to valid_to, both inclusive. It
is matched to attendance days by exploding it into the days it covers,
clipped to the span of days the employee actually has, and equi-joining on
(employee, day). Only true matches are produced, so a person with many
delegations or many days never multiplies into all pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook import codes

DAY_KEY = ["employee_id", "work_date"]


def normalized_kind(kind: Column) -> Column:
    return F.upper(F.rtrim(kind))


def covering_days(delegations: DataFrame, days: DataFrame) -> DataFrame:
    """One row per delegation and covered day, for employees and days present in ``days``."""
    span = days.groupBy("employee_id").agg(F.min("work_date").alias("_lo"), F.max("work_date").alias("_hi"))
    usable = delegations.filter(
        F.col("valid_from").isNotNull() & F.col("valid_to").isNotNull() & (F.col("valid_from") <= F.col("valid_to"))
    )
    lo = F.greatest(F.col("valid_from"), F.col("_lo"))
    hi = F.least(F.col("valid_to"), F.col("_hi"))
    clipped = usable.join(span, "employee_id").withColumns({"_from": lo, "_to": hi}).filter(F.col("_from") <= F.col("_to"))
    exploded = clipped.withColumn("work_date", F.explode(F.sequence(F.col("_from"), F.col("_to"))))
    return exploded.drop("_lo", "_hi", "_from", "_to")


def day_swaps(delegations: DataFrame, days: DataFrame) -> DataFrame:
    """Per (employee, day): the winning swap (latest valid_from, then greatest swap_shift, then quantity)."""
    swaps = delegations.filter(normalized_kind(F.col("kind")) == codes.SWAP_KIND)
    covered = covering_days(swaps, days)
    best = F.max(F.struct("valid_from", "swap_shift", "quantity")).alias("_best")
    return covered.groupBy(*DAY_KEY).agg(best).select(
        *DAY_KEY, F.col("_best.swap_shift").alias("swap_shift"), F.col("_best.quantity").alias("quantity")
    )


def apply_shift_swaps(rows: DataFrame, delegations: DataFrame) -> DataFrame:
    """Covered rows take the swap's shift and quantity and the note 'ZAMIANA ZMIAN'."""
    days = rows.select(*DAY_KEY).distinct()
    swaps = day_swaps(delegations, days)
    joined = rows.join(swaps.withColumn("_swap", F.lit(True)), DAY_KEY, "left")
    hit = F.coalesce(F.col("_swap"), F.lit(False))
    return joined.withColumns(
        {
            "shift": F.when(hit, F.col("swap_shift")).otherwise(F.col("shift")),
            "swap_quantity": F.when(hit, F.col("quantity")).otherwise(F.col("swap_quantity")),
            "shift_note": F.when(hit, F.lit(codes.SWAP_NOTE)).otherwise(F.col("shift_note")),
        }
    ).select(*rows.columns)


def exempting(delegations: DataFrame) -> DataFrame:
    """Delegations that exempt their days from the guarded shift-inference rules.

    A non-swap delegation exempts when the unit changed, or when it stayed
    the same and the kind is not one of the plain transfers. Any null in the
    compared values exempts nothing.
    """
    kind = normalized_kind(F.col("kind"))
    unit, previous = F.col("unit"), F.col("previous_unit")
    condition = (kind != codes.SWAP_KIND) & (
        (unit != previous) | ((unit == previous) & ~kind.isin(*codes.NON_EXEMPT_TRANSFER_KINDS))
    )
    return delegations.filter(F.coalesce(condition, F.lit(False)))


def delegation_exemptions(rows: DataFrame, delegations: DataFrame) -> DataFrame:
    """Distinct (employee, day) with a direct-production row and an exempting delegation."""
    direct_days = rows.filter(F.col("worker_class") == codes.DIRECT_CLASS).select(*DAY_KEY).distinct()
    covered = covering_days(exempting(delegations), direct_days).select(*DAY_KEY).distinct()
    return covered.join(direct_days, DAY_KEY, "left_semi").select(
        F.col("employee_id").cast("int"), F.col("work_date").cast("date")
    )
