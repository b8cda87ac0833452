"""Nearest neighbours by a permutation index over pivots.

A vector is described by the order in which it sees a fixed set of pivots,
nearest first. Near vectors see them in nearly the same order. Each block of
vectors posts its members in one inverted file per pivot, with the place that
the pivot has in the member's order. A query adds up what its own nearest
pivots' files say, which ranks the block by footrule distance between the
orders; the best of them are compared with the query on the vectors themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.session import materialize, new_run_folder

PIVOTS = 256
# How many of its nearest pivots a vector is posted under.
POSTED = 128
# Of each block, the share (and at least the number) of members that are compared exactly.
RERANK_SHARE, RERANK_LEAST = 0.08, 400
BLOCK_VECTORS, BLOCK_QUERIES = 5_000, 1_000


def usable(vector: Column) -> Column:
    """True for vectors with finite components only that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def orders(vectors: np.ndarray, pivots: np.ndarray, posted: int) -> np.ndarray:
    """For each vector the numbers of its nearest pivots, nearest first (equal distances: by number)."""
    distances = (pivots**2).sum(1) - 2 * vectors @ pivots.T
    return np.argsort(distances, axis=1, kind="stable")[:, :posted]


class PivotFiles:
    """The inverted files of one block of vectors, which are sorted by id."""

    def __init__(self, vectors: np.ndarray, pivots: np.ndarray, posted: int = POSTED):
        self.vectors, self.pivots, self.posted = vectors, pivots, min(posted, len(pivots))
        order = orders(vectors, pivots, self.posted)
        by_pivot = np.argsort(order, axis=None, kind="stable")
        ends = np.cumsum(np.bincount(order.ravel(), minlength=len(pivots)))
        self.members = np.split(by_pivot // self.posted, ends[:-1])
        self.places = np.split((by_pivot % self.posted).astype(np.int32), ends[:-1])

    def nearest_orders(self, order: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` members of smallest footrule distance to the order, ties to the lower member.

        A pivot missing from an order takes the place after its last one. The
        distance then is a constant less twice the sum, over common pivots, of
        how far the later of the two places lies before that.
        """
        closeness = np.zeros(len(self.vectors), dtype=np.int64)
        for place, pivot in enumerate(order):
            closeness[self.members[pivot]] += self.posted - np.maximum(self.places[pivot], place)
        return np.argsort(-closeness, kind="stable")[:count]


def search(
    vectors: DataFrame,
    queries: Column,
    k: int = 10,
    key: str = "vec_id",
    vector: str = "embedding",
    pivots: int = PIVOTS,
) -> DataFrame:
    """The ``k`` nearest rows of every row for which ``queries`` holds: query_id, rank, ``key``, score.

    score is the Euclidean distance in double precision; ties go to the
    smaller key. A row is never its own neighbour. Vectors that are null,
    zero, of another length than most, or hold null or non-finite components
    take no part; repeated rows of a key count once.

    Equal vectors beyond the first ``k`` + 1 cannot be in any answer and are
    left out of the index. Vectors and queries meet in blocks of bounded size,
    so memory does not depend on either count, and a query returns ``k`` rows
    from a block, whatever the block holds.
    """
    folder = new_run_folder(vectors.sparkSession, "neighbours")
    rows = vectors.select(
        F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<double>").alias("v"),
        F.coalesce(queries, F.lit(False)).alias("q"),
    )
    valid = materialize(rows.filter(F.col("id").isNotNull() & usable(F.col("v"))).dropDuplicates(["id"]), folder, "valid")
    lengths = valid.groupBy(F.size("v").alias("n")).agg(F.count("*").alias("rows"), F.count_if("q").alias("queries"))
    usual = lengths.orderBy(F.desc("rows"), "n").first()
    schema = "query_id long, id long, score double"
    if usual is None:
        return valid.sparkSession.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    valid = valid.filter(F.size("v") == usual["n"])
    copies = Window.partitionBy("v").orderBy("id")
    indexed = valid.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") <= k + 1).select("id", "v")
    chosen = indexed.orderBy(F.xxhash64("id"), "id").limit(pivots).collect()
    points = np.array([r["v"] for r in chosen])
    vector_blocks = usual["rows"] // BLOCK_VECTORS + 1
    query_blocks = usual["queries"] // BLOCK_QUERIES + 1

    def compare(block: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if not len(block) or not len(asked):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}).astype({"query_id": "int64", "id": "int64"})
        block = block.sort_values("id")
        ids, members = block["id"].to_numpy(), np.stack(block["v"])
        files, out = PivotFiles(members, points), []
        count = max(RERANK_LEAST, int(RERANK_SHARE * len(ids)), k + 1)
        wanted = np.stack(asked["v"])
        for query, point, order in zip(asked["id"], wanted, orders(wanted, points, files.posted)):
            near = files.nearest_orders(order, count)
            near = near[ids[near] != query]
            distances = np.sqrt(((members[near] - point) ** 2).sum(1))
            best = np.lexsort((ids[near], distances))[:k]
            out.append(pd.DataFrame({"query_id": query, "id": ids[near][best], "score": distances[best]}))
        return pd.concat(out)

    left = indexed.withColumns(
        {"b": F.pmod(F.xxhash64("id"), F.lit(vector_blocks)), "c": F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))}
    )
    right = valid.filter("q").select("id", "v").withColumns(
        {"c": F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"), "b": F.explode(F.sequence(F.lit(0), F.lit(vector_blocks - 1)))}
    )
    right = right.withColumn("b", F.col("b").cast("long"))
    found = left.groupBy("b", "c").cogroup(right.groupBy("b", "c")).applyInPandas(compare, schema)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id")))
    return ranked.filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")

