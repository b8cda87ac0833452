"""What the rosters say about staff over time, and which of their codes the lookups lack."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

VERSION = ["full_name", "cost_center", "worker_type", "plant"]


def staff_history(roster: DataFrame) -> DataFrame:
    """From when to when each employee had which name, cost centre, worker type and plant.

    A run goes on over the employee's successive roster days, whatever lies
    between them. Days are told apart before any window, so a badge with very
    many roster rows takes no more room than one with a row a day.
    """
    rows = roster.select("employee_id", "work_date", *VERSION).distinct()
    days = rows.select("employee_id", "work_date").distinct()
    own = Window.partitionBy("employee_id")
    days = days.withColumn("place", F.row_number().over(own.orderBy("work_date"))).withColumn("latest", F.max("work_date").over(own))
    same = Window.partitionBy("employee_id", *VERSION).orderBy("work_date")
    runs = rows.join(days, ["employee_id", "work_date"]).withColumn("run", F.col("place") - F.row_number().over(same))
    return runs.groupBy("employee_id", *VERSION, "run").agg(
        F.min("work_date").alias("first_day"),
        F.max("work_date").alias("last_day"),
        F.count(F.lit(1)).alias("roster_days"),
        (F.max("work_date") == F.max("latest")).alias("is_current"),
    ).drop("run")


def lookup_gaps(roster: DataFrame, area_map: DataFrame, absence_codes: DataFrame, schedule_codes: DataFrame) -> DataFrame:
    """Roster codes that are no key of their lookup, with the employee-days that use them.

    The absence code '0' stands for none and is left out. Text compares exactly.
    """
    coded = F.explode(
        F.array(
            F.struct(F.lit("area_map").alias("lookup"), F.col("cost_center").alias("key_value")),
            F.struct(F.lit("absence_codes").alias("lookup"), F.nullif("absence_code", F.lit("0")).alias("key_value")),
            F.struct(F.lit("schedule_codes").alias("lookup"), F.col("schedule_code").alias("key_value")),
        )
    )
    used = roster.select("employee_id", "work_date", coded.alias("code")).select("employee_id", "work_date", "code.*")
    used = used.filter(F.col("key_value").isNotNull()).distinct()
    held = [("area_map", area_map, "cost_center"), ("absence_codes", absence_codes, "absence_code"), ("schedule_codes", schedule_codes, "schedule_code")]
    keys = None
    for name, rows, key in held:
        part = rows.select(F.lit(name).alias("lookup"), F.col(key).alias("key_value"))
        keys = part if keys is None else keys.unionByName(part)
    per_code = used.groupBy("lookup", "key_value").agg(
        F.count(F.lit(1)).alias("employee_days"), F.min("work_date").alias("first_day"), F.max("work_date").alias("last_day")
    )
    return per_code.join(keys.distinct(), ["lookup", "key_value"], "left_anti")
