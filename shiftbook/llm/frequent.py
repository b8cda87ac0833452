"""Bounded picks: the commonest rows of a table of counts, and samples of texts, of all rows or of each group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F


def commonest(counts: DataFrame, count: str, limit: int) -> list[Row]:
    """Rows of the highest ``count``, commonest first: as many whole steps of the count as ``limit`` can hold.

    A histogram of logarithmic steps, a few hundred rows at most, gives the
    least count that still fits, so the driver never receives more than
    ``limit`` rows, however many tasks there are. ``counts`` is read twice and
    should be a stored table.
    """
    step = F.floor(F.log2(F.col(count)) * 16)
    room, least = limit, None
    for row in counts.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row["step"]
    if least is None:
        return []
    rows = counts.filter(step >= least).collect()
    return sorted(rows, key=lambda r: (-r[count], r[0]))


def sample_texts(rows: DataFrame, text: str, limit: int) -> list[str]:
    """The distinct texts of the ``limit`` smallest hashes; only their hashes are compared over all rows."""
    hashed = rows.select(F.col(text).alias("t"), F.xxhash64(text).alias("h"))
    least = [r["h"] for r in hashed.select("h").distinct().orderBy("h").limit(limit).collect()]
    if not least:
        return []
    picked = hashed.filter(F.col("h") <= least[-1]).groupBy("h").agg(F.min("t").alias("t")).collect()
    return [r["t"] for r in sorted(picked, key=lambda r: r["h"])]


def sample_by_group(rows: DataFrame, group: str, text: str, limit: int) -> DataFrame:
    """(group, text, rows): in each group the distinct texts of the ``limit`` smallest hashes, and its number of rows.

    Only texts with hashes below a bound go to their group's task. The bound
    follows the group's number of distinct hashes and lets half as many again
    through, so large groups travel no more than small ones.
    """
    hashed = rows.select(F.col(group), F.col(text), F.xxhash64(text).alias("_hash"))
    sizes = hashed.groupBy(group, "_hash").count().groupBy(group).agg(F.sum("count").alias("rows"), F.count("_hash").alias("_distinct"))
    bound = (1.5 * limit + 50) / F.col("_distinct") * 2.0**64 - 2.0**63
    near = hashed.join(F.broadcast(sizes), group).filter(F.col("_hash") <= bound)
    distinct = near.groupBy(group, "_hash", "rows").agg(F.min(text).alias(text))
    place = F.row_number().over(Window.partitionBy(group).orderBy("_hash"))
    return distinct.withColumn("_place", place).filter(F.col("_place") <= limit).select(group, text, "rows")
