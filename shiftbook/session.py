"""Spark session defaults for running the engine locally, and the shared work folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "shiftbook") -> SparkSession:
    """A local session with adaptive execution and UTC time, for tools and tests."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_work_root(spark: SparkSession) -> str:
    """The cluster's shared work folder: ``spark.checkpoint.dir`` of the session.

    When the session names none, a folder under the SQL warehouse directory
    is used and registered as the checkpoint directory, so later
    ``checkpoint()`` calls land in the same shared place.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_shiftbook_work"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder for one run's outputs under the shared work root."""
    return f"{shared_work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df, folder: str, name: str):
    """Write ``df`` as a Parquet table ``folder/name`` and read it back.

    Used for the staging tables of a run: the work is done once, later steps
    read compact columnar data with real size statistics, and the lineage is
    cut so a lost executor recomputes from the table, not from the raw feed.
    """
    path = f"{folder}/{name}"
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def compiled_in_pieces(spark: SparkSession) -> Iterator[None]:
    """Let Spark split the code of very many expressions; the JVM only interprets methods of more than 8,000 bytes."""
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def listed_by_core(spark: SparkSession) -> Iterator[None]:
    """Let each core list many folders of a table in one task; by default Spark starts a task for every folder."""
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)
