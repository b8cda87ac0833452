"""Join helper: UPDATE-from-JOIN semantics as a left join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def left_update(
    rows: DataFrame,
    updates: DataFrame,
    on: list[str],
    assignments: dict[str, object],
    condition=None,
    flag: str = "_matched",
) -> DataFrame:
    """Apply UPDATE ... FROM ... JOIN semantics: matched rows take new values, others keep theirs.

    ``updates`` must hold at most one row per key. It is left-joined to
    ``rows``; a match flag decides, so a matched null still overwrites.
    ``assignments`` maps a target column to a Column expression over the
    joined row (update columns are prefixed ``u_``); all of them read the row
    as it was before the update. ``condition`` further limits which rows are
    updated.
    """
    extra = [c for c in updates.columns if c not in on]
    renamed = updates.withColumnsRenamed({c: "u_" + c for c in extra}).withColumn(flag, F.lit(True))
    joined = rows.join(renamed, on, "left")
    hit = F.coalesce(F.col(flag), F.lit(False))
    if condition is not None:
        hit = hit & F.coalesce(condition, F.lit(False))
    joined = joined.withColumn("_hit", hit)
    hit_col = F.col("_hit")
    out = joined.withColumns({c: F.when(hit_col, v).otherwise(F.col(c)) for c, v in assignments.items()})
    return out.select(*rows.columns)
