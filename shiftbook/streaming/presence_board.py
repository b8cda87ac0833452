"""A live board of who is on site, kept from punch files as they arrive.

Every micro-batch adds the latest punch of each employee in its own files to
the board, so it costs as much as these files. Readers take the latest punch
per employee of what was added; from time to time a batch merges it into one
row per employee. No watermark is set, so a punch is never dropped for its
age; an older one simply doesn't win.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shiftbook import codes
from shiftbook.functions.clocks import hhmm
from shiftbook.functions.fields import latin1, space_count, strip_terminator
from shiftbook.sources.punch_lines import punch_columns
from shiftbook.streaming.inbox_stream import Gathered, StreamConfig, file_lines, listed_path, run_file_stream

BOARD = T.StructType(
    [
        T.StructField("employee_id", T.IntegerType()),
        T.StructField("last_date", T.DateType()),
        T.StructField("last_clock", T.StringType()),
        T.StructField("on_site", T.BooleanType()),
    ]
)


def latest_rows(board: DataFrame) -> DataFrame:
    """One row per employee: the latest punch; within one minute an entry counts as later than an exit."""
    last = F.max(F.struct("last_date", "last_clock", "on_site")).alias("last")
    return board.groupBy("employee_id").agg(last).select("employee_id", "last.*")


def latest_punches(files: DataFrame, known: DataFrame, mounted_at: str = "") -> DataFrame:
    """Each employee's latest punch in ``files``, of files whose path ``known`` doesn't hold."""
    first_line = F.substring_index(latin1(F.col("content")), "\n", 1)
    punch_files = files.withColumn("path", listed_path(F.col("path"), mounted_at)).filter(space_count(first_line) < 2)
    lines = file_lines(punch_files.join(known.select("path"), "path", "left_anti"))
    lines = lines.select(strip_terminator(F.col("raw")).alias("content")).filter(F.length("content") > codes.SKIP_MAX_BYTES)
    parsed = lines.select(*[c.alias(name) for name, c in punch_columns(F.col("content")).items()])
    valid = parsed.filter(F.col("reason").isNull() & F.col("direction").isin(0, 1))
    return latest_rows(
        valid.select(
            "employee_id",
            F.col("work_date").alias("last_date"),
            hhmm(F.col("clock")).alias("last_clock"),
            (F.col("direction") == 0).alias("on_site"),
        )
    )


def run_presence_board(spark: SparkSession, known: DataFrame, config: StreamConfig) -> None:
    """Update the board with every batch of the files available now, then stop; restartable from the checkpoint."""
    board = Gathered(spark, config.store_root, "board", BOARD)

    def update(files: DataFrame, batch: int) -> None:
        after = board.last_merge(batch)
        board.add(latest_punches(files, known, config.mounted_at), after, batch)
        if batch - after >= config.batches_per_load:
            board.add(latest_rows(board.rows(after)), batch, batch)

    run_file_stream(spark, config, update)


def presence_board(spark: SparkSession, config: StreamConfig) -> DataFrame:
    """The board after the latest batch.

    A merge may be under way or have stopped half-way, so what it merges is read too.
    """
    board = Gathered(spark, config.store_root, "board", BOARD)
    last = board.last_merge()
    return latest_rows(board.rows(last).unionByName(board.rows(board.last_merge(last))))
