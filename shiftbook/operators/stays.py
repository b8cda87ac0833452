"""Stays on site from badge punches: occupancy by the hour, and days without enough rest.

Times are minutes since 1970-01-01 as punched, so every day has 1,440 of them.
All windows are keyed by employee and day, which keeps a badge that many
people share spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook import codes
from shiftbook.functions.clocks import hhmm

DAY_MINUTES = 24 * 60
MIN_REST = 11 * 60


def minute_of(clock: Column) -> Column:
    """Minutes since midnight of an HH:MM clock."""
    return F.substring(clock, 1, 2).cast("int") * 60 + F.substring(clock, 4, 2).cast("int")


def stays(punches: DataFrame) -> DataFrame:
    """(employee_id, work_date, begins, ends): each entry whose next punch is an exit.

    The exit is on the same date, or on the following one before 10:00. Equal
    punches are one, and exits come first within a minute.
    """
    punch = F.struct(minute_of(hhmm(F.col("clock"))).alias("minute"), (F.col("direction") == 0).alias("entry")).alias("punch")
    distinct = punches.filter(F.col("direction").isin(0, 1)).select("employee_id", "work_date", punch).distinct()
    in_day = Window.partitionBy("employee_id", "work_date").orderBy("punch")
    morning = distinct.groupBy("employee_id", F.date_sub("work_date", 1).alias("work_date")).agg(F.min("punch").alias("morning"))
    morning = morning.filter(F.col("morning.minute") < int(codes.OVERNIGHT_EXIT_BEFORE[:2]) * 60)
    followed = distinct.withColumn("next", F.lead("punch").over(in_day)).join(morning, ["employee_id", "work_date"], "left")
    last = F.col("next").isNull()
    exit_ = F.when(last & ~F.col("morning.entry"), F.col("morning.minute") + DAY_MINUTES).when(~F.col("next.entry"), F.col("next.minute"))
    midnight = F.unix_date("work_date").cast("long") * DAY_MINUTES
    return followed.filter(F.col("punch.entry") & exit_.isNotNull()).select(
        "employee_id", "work_date", (midnight + F.col("punch.minute")).alias("begins"), (midnight + exit_).alias("ends")
    )


def site_occupancy(stays_: DataFrame, roster: DataFrame) -> DataFrame:
    """Per plant, day and hour with anyone on site: distinct employees, and the most in one minute.

    A stay belongs to every plant that its employee's roster rows name on the
    day it began, or to the null plant without such a row.
    """
    plants = roster.select("employee_id", "work_date", "plant").distinct()
    placed = stays_.join(plants, ["employee_id", "work_date"], "left")
    hours = F.sequence(F.floor(F.col("begins") / 60), F.floor((F.col("ends") - 1) / 60))
    by_hour = placed.select("plant", "employee_id", "begins", "ends", F.explode(hours).alias("hour"))
    person = Window.partitionBy("plant", "hour", "employee_id").orderBy("begins")
    comes = F.struct(F.greatest(F.col("begins") - 60 * F.col("hour"), F.lit(0)).alias("minute"), F.lit(1).alias("change"))
    goes = F.struct((F.col("ends") - 60 * F.col("hour")).alias("minute"), F.lit(-1).alias("change"))
    first = (F.row_number().over(person) == 1).cast("int")
    moves = by_hour.withColumn("first", first).select("plant", "hour", "first", F.explode(F.array(comes, goes)).alias("move"))
    # At most sixty rows an hour are left, however many people there are.
    minutes = moves.filter("move.minute < 60").groupBy("plant", "hour", "move.minute").agg(
        F.sum("move.change").alias("change"), F.sum(F.when(F.col("move.change") == 1, F.col("first"))).alias("first")
    )
    inside = F.sum("change").over(Window.partitionBy("plant", "hour").orderBy("minute"))
    return minutes.withColumn("inside", inside).groupBy("plant", "hour").agg(
        F.sum("first").alias("employees"), F.max("inside").alias("peak")
    ).select(
        "plant",
        F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day"),
        (F.col("hour") % 24).cast("int").alias("hour"),
        "employees",
        "peak",
    )


def rest_breaches(stays_: DataFrame, min_rest: int = MIN_REST) -> DataFrame:
    """Employee-days whose 24 hours from the first entry hold less than ``min_rest`` unbroken minutes outside all stays."""
    day = ["employee_id", "work_date"]
    follow = stays_.withColumn("work_date", F.date_sub("work_date", 1)).withColumn("own", F.lit(False))
    both = stays_.withColumn("own", F.lit(True)).unionByName(follow)
    first = F.min(F.when(F.col("own"), F.col("begins"))).over(Window.partitionBy(*day))
    within = both.withColumn("first", first).withColumn("end_of_day", F.col("first") + DAY_MINUTES).filter("begins < end_of_day")
    following = F.coalesce(F.lead("begins").over(Window.partitionBy(*day).orderBy("begins")), F.col("end_of_day"))
    rest = F.greatest(following - F.col("ends"), F.lit(0))
    found = within.withColumn("rest", rest).groupBy(*day).agg(F.max("rest").alias("rest_minutes"), F.min("first").alias("first"))
    minute = F.col("first") % DAY_MINUTES
    clock = F.format_string("%02d:%02d", F.floor(minute / 60), minute % 60)
    return found.filter(F.col("rest_minutes") < min_rest).select(*day, clock.alias("first_entry"), "rest_minutes")
