"""Clock-of-day text: punch clocks as HH:MM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hhmm(clock: Column) -> Column:
    """Digit clocks of one to four digits become HH:MM ('545' -> '05:45'); other values pass through.

    HH:MM text sorts in time order, which the min/max clock rules rely on.
    """
    padded = F.lpad(clock, 4, "0")
    return F.when(
        clock.rlike(r"\A[0-9]{1,4}\z"),
        F.concat(F.substring(padded, 1, 2), F.lit(":"), F.substring(padded, 3, 2)),
    ).otherwise(clock)


def hour_text(clock: Column) -> Column:
    """The first two characters of a clock: its hour as text."""
    return F.substring(clock, 1, 2)


def is_blank(value: Column) -> Column:
    """True for '' and all-space text."""
    return F.trim(value) == F.lit("")
