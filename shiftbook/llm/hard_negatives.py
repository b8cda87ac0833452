"""Hard negatives: rows of another label that score close to, yet below, an anchor's positives.

Every vector is stored with its norm and its angles to a few reference
directions, sorted so that neighbours in the table have like angles. The
triangle inequality for angles then gives an interval for the angle between an
anchor and a whole window of rows. With the norms it bounds their scores, a
little widened against rounding. Only windows whose bounds overlap what the
anchor still looks for are scored, exactly, on the integer vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.session import materialize, new_run_folder

DIRECTIONS = 24
# Rows that share one interval, and anchors that travel to the workers at a time.
WINDOW_ROWS = 256
ANCHOR_BLOCK = 4_000
# Queries that are scored against a window at once.
SLAB = 2_048
ANGLE_ERROR = 1e-6
LEAST, MOST = np.iinfo(np.int64).min + 1, np.iinfo(np.int64).max


def angles(vectors: np.ndarray, directions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Norm of every vector and its angle to every unit direction; a zero vector is at right angles to all."""
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ directions.T / np.where(norms > 0, norms, 1)[:, None]
    return norms, np.arccos(np.clip(cosines, -1, 1))


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of all rows of ``a`` with all of ``b``, held within the range of a long.

    Doubles are exact while no sum can pass 2**53; beyond that Python integers do the work.
    """
    largest = np.linalg.norm(a, axis=1).max(initial=0) * np.linalg.norm(b, axis=1).max(initial=0)
    if largest < 2**52:
        return (a @ b.T).astype(np.int64)
    whole = [[[int(x) for x in row] for row in side] for side in (a, b)]
    sums = [[sum(x * y for x, y in zip(p, q)) for q in whole[1]] for p in whole[0]]
    return np.array([[min(max(s, int(LEAST)), int(MOST)) for s in row] for row in sums], dtype=np.int64)


@dataclass
class Wanted:
    """What is searched: for each query the ``k`` best rows with a score from ``low`` to ``high``."""

    query: np.ndarray  # number that the result carries
    own: np.ndarray  # id of the row itself, which never counts
    label: np.ndarray
    vector: np.ndarray
    norm: np.ndarray
    angle: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same_label: bool
    k: int


class Best:
    """The best rows found so far for every query: greatest score first, then smallest id."""

    def __init__(self, wanted: Wanted):
        self.wanted = wanted
        n = len(wanted.query)
        self.score = np.full((n, wanted.k), LEAST)
        self.id = np.full((n, wanted.k), MOST)

    def open_queries(self, norm: np.ndarray, angle: np.ndarray) -> np.ndarray:
        """The queries for which a window of rows with these norms and angles may hold a wanted row."""
        w = self.wanted
        nearest, farthest = angle.min(0), angle.max(0)
        apart = np.maximum(w.angle - farthest, nearest - w.angle).max(1)
        most = np.minimum(w.angle + farthest, 2 * np.pi - w.angle - nearest).min(1)
        highest = np.cos(np.clip(apart - ANGLE_ERROR, 0, np.pi))
        lowest = np.cos(np.clip(most + ANGLE_ERROR, 0, np.pi))
        upper = w.norm * np.where(highest > 0, norm.max(), norm.min()) * highest
        lower = w.norm * np.where(lowest > 0, norm.min(), norm.max()) * lowest
        slack = 1 + 1e-9 * w.norm * norm.max()
        floor = np.maximum(w.low, self.score[:, -1])
        return np.flatnonzero((upper + slack >= floor) & (lower - slack <= w.high))

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, queries: np.ndarray) -> None:
        """Score rows against some of the queries and keep the best."""
        w = self.wanted
        for at in range(0, len(queries), SLAB):
            q = queries[at : at + SLAB]
            found = scores(w.vector[q], vectors)
            last, last_id = self.score[q, -1:], self.id[q, -1:]
            good = (labels == w.label[q][:, None]) == w.same_label
            good &= (found >= w.low[q][:, None]) & (found <= w.high[q][:, None]) & (ids != w.own[q][:, None])
            good &= (found > last) | (found == last) & (ids < last_id)
            if found.shape[1] > w.k:  # what lies below the k-th best of the window itself is out
                held = np.where(good, found, LEAST)
                good &= found >= np.partition(held, -w.k, axis=1)[:, [-w.k]]
            row, column = np.nonzero(good)
            changed = np.unique(row)
            if not len(changed):
                continue
            row = np.concatenate([row, np.repeat(changed, w.k)])
            score = np.concatenate([found[good], self.score[q[changed]].ravel()])
            id_ = np.concatenate([ids[column], self.id[q[changed]].ravel()])
            order = np.lexsort((id_, -score, row))
            first = np.searchsorted(row[order], changed)
            take = order[first[:, None] + np.arange(w.k)]
            self.score[q[changed]], self.id[q[changed]] = score[take], id_[take]

    def rows(self) -> pd.DataFrame:
        at, place = np.nonzero(self.id < MOST)
        return pd.DataFrame({"query": self.wanted.query[at], "id": self.id[at, place], "score": self.score[at, place]})


def _search(rows: DataFrame, wanted: Wanted) -> DataFrame:
    """(query, id, score): the ``k`` best rows of every task for every query."""
    shared = rows.sparkSession.sparkContext.broadcast(wanted)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(shared.value)
        for batch in batches:
            if not len(batch):
                continue
            ids, labels = batch["id"].to_numpy(), batch["label"].to_numpy()
            norm, angle, vectors = batch["norm"].to_numpy(), np.stack(batch["angle"]), np.stack(batch["v"])
            for at in range(0, len(ids), WINDOW_ROWS):
                part = slice(at, at + WINDOW_ROWS)
                open_ = best.open_queries(norm[part], angle[part])
                if len(open_):
                    best.add(ids[part], labels[part], vectors[part], open_)
        yield best.rows()

    return rows.select("id", "label", "norm", "angle", "v").mapInPandas(run, "query long, id long, score long")


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def prepare(vectors: DataFrame, anchors: Column, key: str, label: str, vector: str, scale: float, folder: str) -> DataFrame | None:
    """Stored table of the rows that take part, with norms and angles, windows of like angles together; None when empty."""
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    whole = F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * scale).cast("double"))
    rows = vectors.filter(F.col(key).isNotNull() & F.col(label).isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows.select(
        F.col(key).cast("long").alias("id"),
        F.struct(F.col(label).alias("label"), whole.alias("v"), F.coalesce(anchors, F.lit(False)).alias("anchor")).alias("_row"),
    )
    rows = materialize(rows.groupBy("id").agg(F.min("_row").alias("_row")).select("id", "_row.*"), folder, "rows")
    width = rows.agg(F.max(F.size("v"))).first()[0]
    if width is None:
        return None
    chosen = rows.filter(F.exists("v", lambda x: x != 0)).orderBy(F.xxhash64("id"), "id").limit(DIRECTIONS).collect()
    directions = np.zeros((max(1, len(chosen)), max(1, width)))
    directions[0, 0] = 1
    for i, r in enumerate(chosen):
        directions[i] = np.pad(r["v"], (0, directions.shape[1] - len(r["v"])))
    directions /= np.linalg.norm(directions, axis=1)[:, None]

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            wide = np.stack([np.pad(v, (0, directions.shape[1] - len(v))) for v in batch["v"]])
            norm, angle = angles(wide, directions)
            yield batch.assign(v=list(wide), norm=norm, angle=list(angle), cell=angle.argmin(1), near=angle.min(1))

    kind = rows.schema["label"].dataType.simpleString()
    schema = f"id long, label {kind}, v array<double>, anchor boolean, norm double, angle array<double>, cell int, near double"
    order = ["label", "cell", "near", "id"]
    placed = rows.mapInPandas(place, schema).repartitionByRange(*order).sortWithinPartitions(*order)
    return materialize(placed, folder, "placed")


def mine(
    vectors: DataFrame,
    anchors: Column,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
    positives: int = 5,
    negatives: int = 3,
    margin: tuple[int, int] = (50, 95),
    scale: float = 256,
) -> DataFrame:
    """Hard negatives of every row for which ``anchors`` holds.

    Components are multiplied by ``scale`` and rounded down; a score is the
    integer inner product with the anchor. Greater scores come first, ties by
    smaller key. An anchor's positives are its first ``positives`` other rows
    of the same label. For each, the first ``negatives`` rows of other labels
    whose score is between ``margin`` percent of the positive's are returned:
    anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Rows with a null key or label, or a vector that is null or has a null or
    non-finite component, take no part. A key's repeated rows count once (the
    least by label, then vector). Shorter vectors are filled up with zeros. Scores beyond
    the range of a long are held at its ends.

    Anchors travel to the rows in blocks of bounded size, so rows are never
    copied or shuffled for the comparison, and a task keeps a few rows per anchor.
    """
    spark = vectors.sparkSession
    folder = new_run_folder(spark, "hard-negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    rows = prepare(vectors, anchors, key, label, vector, scale, folder)
    blocks = 0 if rows is None else -(-rows.filter("anchor").count() // ANCHOR_BLOCK)
    result = spark.createDataFrame([], schema)
    for number in range(blocks):
        block = rows.filter("anchor").filter(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number)
        asked = block.select("id", "label", "v", "norm", "angle").toPandas()
        if not len(asked):
            continue
        asked = asked.sort_values("id", ignore_index=True)
        ids, labels, v = asked["id"].to_numpy(), asked["label"].to_numpy(), np.stack(asked["v"])
        norm, angle = asked["norm"].to_numpy(), np.stack(asked["angle"])
        every = np.arange(len(ids))
        first = Wanted(every, ids, labels, v, norm, angle, np.full(len(ids), LEAST), np.full(len(ids), MOST), True, positives)
        near = _top(_search(rows, first), positives).toPandas().sort_values(["query", "rank"], ignore_index=True)
        at = near["query"].to_numpy()
        low = [-(-margin[0] * int(s) // 100) for s in near["score"]]
        high = [margin[1] * int(s) // 100 for s in near["score"]]
        low, high = (np.array(x, dtype=np.int64) for x in (low, high))
        pairs = np.arange(len(near))
        second = Wanted(pairs, ids[at], labels[at], v[at], norm[at], angle[at], low, high, False, negatives)
        found = materialize(_top(_search(rows, second), negatives), folder, f"block={number}")
        named = pd.DataFrame({"query": pairs, "anchor_id": ids[at], "positive_id": near["id"], "positive_score": near["score"]})
        if len(named):
            named = spark.createDataFrame(named, "query long, anchor_id long, positive_id long, positive_score long")
            result = result.unionByName(
                found.join(named, "query").select(
                    "anchor_id",
                    "positive_id",
                    "rank",
                    F.col("id").alias("negative_id"),
                    "positive_score",
                    F.col("score").alias("negative_score"),
                )
            )
    return result
