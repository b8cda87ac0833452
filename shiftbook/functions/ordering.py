"""Distributed numbering and greatest-row-per-key helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.session import materialize, new_run_folder


def number_rows(df: DataFrame, order: list[Column], name: str, partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (a total order), without one-task sorting.

    Rows are range-partitioned by the order, numbered inside each range, and
    offset by the sizes of the ranges before them. Only the per-range counts
    (one row per partition) go through a single window.

    The ranged rows are written once, with their range, and both the sizes
    and the rows are read from that table. Range bounds come from a sample,
    so a second evaluation could cut the ranges elsewhere, and offsets would
    then belong to other rows.
    """
    spark = df.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    cut = df.repartitionByRange(n, *order).withColumn("_range", F.spark_partition_id())
    ranged = materialize(cut, new_run_folder(spark, "numbering"), "ranges")
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_range",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    within = Window.partitionBy("_range").orderBy(*order)
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.row_number().over(within)).cast("int"))
        .drop("_range", "_offset")
    )


def greatest_per_key(df: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """One row per key holding the greatest ``values`` tuple (code-point order, nulls lowest).

    Runs as a partial aggregation, so a hot key is combined map-side.
    """
    best = F.max(F.struct(*[F.col(v) for v in values])).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best")[v].alias(v) for v in values])
