"""File numbering on large listings, and numbers that stay put between runs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shiftbook.functions.fields import all_digits
from shiftbook.sources import inbox
from shiftbook.sources.tables import Inputs


@pytest.mark.parametrize("partitions", [2, 4, 8])
def test_large_listing_is_numbered_without_gaps(spark, partitions):
    """20,000 files, many with equal times: each gets its position by (time, path)."""
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    files = spark.range(0, 20_000, 1, partitions * 3).select(
        F.concat(F.lit("/in/"), F.sha1(F.col("id").cast("string")), F.lit(".txt")).alias("path"),
        (F.lit(dt.datetime(2026, 1, 1)) + F.make_dt_interval(secs=F.col("id") * 7919 % 5000)).alias("modified_at"),
        F.col("id").alias("size_bytes"),
    )
    rows = inbox.file_manifest(files).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    ordered = sorted(rows, key=lambda r: (r["modified_at"], r["path"]))
    assert [r["file_seq"] for r in ordered] == list(range(1, 20_001))


def test_codes_ending_in_a_line_terminator_are_not_digits(spark):
    rows = spark.createDataFrame([("10",), ("10\x85",), ("10\r",), ("10\n",), ("",)], ["v"])
    assert [r[0] for r in rows.select(all_digits(F.col("v"))).collect()] == [True, False, False, False, False]


class _Feed(Inputs):
    """The small feed with another listing and other lines (made up for the test)."""

    def __init__(self, spark, folder, files, lines):
        super().__init__(spark, folder)
        self._cache |= {"feed_files": files, "feed_lines": lines}


def _feed(spark, folder, *names_times_clocks):
    files = [(f"/made-up/{n}.txt", t, 27) for n, t, _ in names_times_clocks]
    lines = [
        (f"/made-up/{n}.txt", 0, bytearray(f"000000100042 270104{clock}00\n".encode())) for n, _, clock in names_times_clocks
    ]
    return _Feed(
        spark,
        folder,
        spark.createDataFrame(files, "path string, modified_at timestamp, size_bytes long"),
        spark.createDataFrame(lines, "path string, line_no int, raw binary"),
    )
