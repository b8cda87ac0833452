"""Hard negatives against brute force on small made-up vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from shiftbook.llm import hard_negatives


def brute(rows):
    """Every anchor's negatives, with Python integers throughout."""
    clean = {}
    for key, label, vector in rows:
        if key is None or label is None or vector is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        row = (label, [math.floor(256 * x) for x in vector])
        clean[key] = min(clean.get(key, row), row)
    out = []
    for anchor in (k for k in clean if k % 5 == 0):
        label, own = clean[anchor]
        scored = sorted((-sum(a * b for a, b in zip(own, v)), k, g) for k, (g, v) in clean.items() if k != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out += [(anchor, positive, i + 1, k, -p, -n) for i, (n, k, _) in enumerate(near[:3])]
    return sorted(out)


def made_up_rows(rng):
    centres = [[rng.gauss(0, 1) for _ in range(8)] for _ in range(4)]
    rows = []
    for i in range(400):
        label = rng.randrange(4)
        rows.append((i, rng.choice([label, label, rng.randrange(4)]), [c + rng.gauss(0, 0.5) for c in centres[label]]))
    rows += [(1000 + i, 1 + i % 2, [0.5] * 8) for i in range(300)]  # one common vector under two labels
    rows += [(2000, 1, [0.0] * 8), (2001, None, [1.0] * 8), (2005, 2, None), (2010, 2, [float("nan")] + [1.0] * 7)]
    rows += [(2015, 2, [None] + [1.0] * 7), (2020, 2, [float("inf")] * 8), (2025, 3, []), (None, 1, [1.0] * 8)]
    rows += [(2030, 3, [1.0, 2.0]), (5, 0, [1.0] * 8), (5, 0, [1.0] * 8), (2035, 1, [3e5] * 8), (2036, 2, [2e5] * 8)]
    return rows


def test_negatives_of_every_anchor(spark, monkeypatch):
    rows = made_up_rows(random.Random(1))
    frame = spark.createDataFrame([r + (0,) for r in rows], "vec_id long, label int, embedding array<double>, rank int")
    for block in (4_000, 60):  # one block of anchors, and several
        monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", block)
        found = hard_negatives.mine(frame.repartition(4), F.col("vec_id") % 5 == 0)
        assert sorted(map(tuple, found.collect())) == brute(rows)
    assert hard_negatives.mine(frame.limit(0), F.lit(True)).count() == 0
    assert hard_negatives.mine(frame.filter("label = 1"), F.lit(True)).count() == 0


def test_windows_are_left_out_only_when_no_row_can_count():
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 8))
    rows = np.floor(256 * (centres.repeat(40, 0) + 0.1 * rng.normal(size=(240, 8))))
    directions = centres / np.linalg.norm(centres, axis=1)[:, None]
    norm, angle = hard_negatives.angles(rows, directions)
    exact, ids, labels = hard_negatives.scores(rows, rows), np.arange(240), np.zeros(240)
    low = np.sort(exact, axis=1)[:, -20]
    high = np.full(240, hard_negatives.MOST)
    best = hard_negatives.Best(hard_negatives.Wanted(ids, ids, labels, rows, norm, angle, low, high, True, 5))
    left_out = 0
    for at in range(0, 240, 40):
        part = slice(at, at + 40)
        shut = np.setdiff1d(ids, best.open_queries(norm[part], angle[part]))
        assert (exact[shut, part] < low[shut][:, None]).all()
        left_out += len(shut)
    assert left_out > 600  # of 1,440
