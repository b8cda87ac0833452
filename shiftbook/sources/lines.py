"""Parse the loadable lines of both file kinds in one pass.

Every line carries its file's kind, so one scan of the line bytes yields
punch and roster rows together: each output column takes the field of the
line's own layout, and ``reason`` says why a line is rejected (null when it
loads). Only rejects keep their ``content``. Staging this one table, partitioned by kind and acceptance, halves
the reads of the largest input compared with parsing each kind separately.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.sources import punch_lines, roster_lines


def parse_lines(lines: DataFrame) -> DataFrame:
    """Loadable lines of both kinds, parsed by their file's layout, with ``kind`` and ``reason``.

    The date is a column before the other fields are, and ``reason`` before
    ``content`` is dropped, as Spark would compute both anew wherever they are used.
    """
    content, is_punch = F.col("content"), F.col("kind") == "punch"
    date = F.when(is_punch, punch_lines.punch_date(content)).otherwise(roster_lines.roster_date(content))
    punch = punch_lines.punch_columns(content, F.col("_date"))
    roster = roster_lines.roster_columns(content, F.col("_date"))
    picked = {}
    for name in dict.fromkeys([*punch, *roster]):
        if name in punch and name in roster:
            picked[name] = F.when(is_punch, punch[name]).otherwise(roster[name])
        elif name in punch:
            picked[name] = F.when(is_punch, punch[name])
        else:
            picked[name] = F.when(~is_punch, roster[name])
    # Both layouts share these, so no choice is left to make.
    picked |= {"work_date": F.col("_date")}
    parsed = lines.filter(~F.col("skipped")).withColumn("_date", date).select(
        "path", "line_no", "file_seq", "kind", "content", *[v.alias(k) for k, v in picked.items()]
    )
    return parsed.withColumn("content", F.when(F.col("reason").isNotNull(), content))


def of_kind(parsed: DataFrame, kind: str, accepted: bool) -> DataFrame:
    """Parsed lines of one kind, accepted or rejected."""
    reason_test = F.col("reason").isNull() if accepted else F.col("reason").isNotNull()
    return parsed.filter((F.col("kind") == kind) & reason_test)
