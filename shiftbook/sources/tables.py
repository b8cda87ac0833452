"""Read the engine's input tables with fixed schemas.

Each table is one Parquet dataset ``<folder>/<name>.parquet``. Columns are
selected and cast to the engine's schema, so a source with extra columns or
wider types still yields the same DataFrame, and Parquet column pruning and
filter pushdown apply to every later step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftbook import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "feed_files": schemas.FEED_FILES,
    "feed_lines": schemas.FEED_LINES,
    "load_ledger": schemas.LOAD_LEDGER,
    "area_map": schemas.AREA_MAP,
    "absence_codes": schemas.ABSENCE_CODES,
    "schedule_codes": schemas.SCHEDULE_CODES,
    "delegations": schemas.DELEGATIONS,
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns from ``df``, cast to their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``folder``, with the engine's schema."""
    return conform(spark.read.parquet(f"{folder}/{name}.parquet"), TABLE_SCHEMAS[name])


class Inputs:
    """The input tables of one feed folder, read lazily and once per name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}

    def signature(self) -> tuple:
        """(path, length, modification time) of every file under the folder: changes when any input does."""
        sc = self.spark.sparkContext
        jvm = sc._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.folder)
        fs = root.getFileSystem(sc._jsc.hadoopConfiguration())
        found = []
        it = fs.listFiles(root, True)
        while it.hasNext():
            status = it.next()
            found.append((status.getPath().toString(), status.getLen(), status.getModificationTime()))
        return tuple(sorted(found))

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def feed_files(self) -> DataFrame:
        return self.table("feed_files")

    @property
    def feed_lines(self) -> DataFrame:
        return self.table("feed_lines")

    @property
    def load_ledger(self) -> DataFrame:
        return self.table("load_ledger")

    @property
    def area_map(self) -> DataFrame:
        return self.table("area_map")

    @property
    def absence_codes(self) -> DataFrame:
        return self.table("absence_codes")

    @property
    def schedule_codes(self) -> DataFrame:
        return self.table("schedule_codes")

    @property
    def delegations(self) -> DataFrame:
        return self.table("delegations")
