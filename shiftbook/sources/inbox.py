"""The inbox: which files a run considers, in what order, and their lines.

``file_manifest`` numbers the ``*.txt`` files of the listing in arrival order
(modification time, then path). ``new_files`` drops paths the ledger already
holds. ``read_lines`` turns every line of a new file into a row, and
``route_files`` decides from a file's first line whether it is a roster or a
punch export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook import codes
from shiftbook.functions.fields import latin1, space_count, strip_terminator
from shiftbook.functions.ordering import number_rows

INBOX_SUFFIX = ".txt"


def file_manifest(feed_files: DataFrame, suffix: str = INBOX_SUFFIX) -> DataFrame:
    """Inbox files (path ending in ``suffix``, case-sensitive) with ``file_seq`` in arrival order."""
    inbox = feed_files.filter(F.col("path").endswith(suffix)).select("path", "modified_at", "size_bytes")
    numbered = number_rows(inbox, [F.col("modified_at").asc(), F.col("path").asc()], "file_seq")
    return numbered.select("path", "modified_at", "size_bytes", "file_seq")


def new_files(manifest: DataFrame, ledger: DataFrame) -> DataFrame:
    """Manifest rows whose exact path is not in the ledger; a known path is skipped even if changed."""
    known = ledger.select("path").distinct()
    return manifest.join(known, "path", "left_anti").select("path", "modified_at", "size_bytes", "file_seq")


def read_lines(files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """One row per line of each file: content without its terminator, and whether it is too short to load.

    ``files`` is a per-file table (path, file_seq and any further per-file
    columns, such as the kind from ``route_files``); its columns are carried
    onto every line. It holds one row per file, so Spark broadcasts it when
    its measured size allows and no line is shuffled for this join.
    """
    content = strip_terminator(F.col("raw"))
    extra = [c for c in files.columns if c not in ("path", "file_seq", "modified_at", "size_bytes")]
    return (
        feed_lines.join(files.select("path", "file_seq", *extra), "path")
        .select(
            "path",
            "file_seq",
            F.col("line_no").cast("int").alias("line_no"),
            content.alias("content"),
            *extra,
        )
        .withColumn("skipped", F.length("content") <= codes.SKIP_MAX_BYTES)
    )


def route_files(files: DataFrame, feed_lines: DataFrame) -> DataFrame:
    """Kind of each file: 'roster' when its first line holds at least two spaces, else 'punch'.

    Only line 0 of each file is read (the filter reaches the Parquet scan).
    """
    first = feed_lines.filter(F.col("line_no") == 0).select(
        "path", (space_count(latin1(strip_terminator(F.col("raw")))) >= 2).alias("_roster")
    )
    return files.select("path", "file_seq").join(first, "path", "left").select(
        "path",
        "file_seq",
        F.when(F.coalesce(F.col("_roster"), F.lit(False)), F.lit("roster")).otherwise(F.lit("punch")).alias("kind"),
    )


def lines_of_kind(lines: DataFrame, kind: str) -> DataFrame:
    """Loadable lines (not skipped) of the files routed to ``kind``; ``lines`` carry their file's kind."""
    return lines.filter(~F.col("skipped") & (F.col("kind") == kind))
