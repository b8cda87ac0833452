"""Periodic runs against brute force on small made-up word rows."""

import random

import numpy as np

from shiftbook.llm import periodic_runs


def brute_runs(words, least=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - start + period >= max(least, 2 * period):
                found.setdefault((start, end - start + period), period)
            start = end + 1
    return sorted((s, p, n) for (s, n), p in found.items())


def brute_collapse(words, runs):
    dropped = {i for start, period, length in runs for i in range(start + period, start + length)}
    return [w for i, w in enumerate(words) if i not in dropped]


def periodic_rows(rng):
    rows = [[], [1], [1] * 11, [1] * 12, [2] * 300, list(range(40)) * 2, [1, 2] * 6 + [3] + [1, 2] * 6]
    fib = [[1], [2]]
    while len(fib[-1]) < 300:
        fib.append(fib[-1] + fib[-2])
    rows.append(fib[-1])
    for _ in range(150):
        row = [rng.randrange(rng.choice([2, 3, 30])) for _ in range(rng.randrange(60))]
        piece = [rng.randrange(5) for _ in range(rng.randrange(1, 90))]
        rows.append(row + piece * rng.randrange(4) + piece[: rng.randrange(len(piece))] + row[:10])
    return rows


def test_differences_are_covered():
    differences = {(a - b) % periodic_runs.MODULUS for a in periodic_runs.COVER for b in periodic_runs.COVER}
    assert differences == set(range(periodic_runs.MODULUS))


def test_runs_of_a_batch():
    rows = periodic_rows(random.Random(3))
    found = periodic_runs.find_runs([np.array(r, dtype=np.int64) for r in rows])
    for i, row in enumerate(rows):
        own = found[found["text"] == i]
        assert list(zip(own["start"], own["period"], own["length"])) == brute_runs(row), row


def test_marked_documents(spark):
    rows = [[f"w{w}" for w in row] for row in periodic_rows(random.Random(4))]
    texts = [None, "", " \t\n", "Ä b " * 20] + [spaced(r) for r in rows]
    docs = spark.createDataFrame([(i % 150, t, i) for i, t in enumerate(texts)], "doc_id long, text string, runs int")
    found = periodic_runs.mark_runs(docs.repartition(3)).collect()
    key = lambda r: (r[0], [tuple(x) for x in r[1]], r[2])
    expected = []
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = brute_runs(words)
        collapsed = b" ".join(brute_collapse(words, runs)).decode()
        expected.append((i % 150, [(s, n, p) for s, p, n in runs], collapsed))
    assert sorted(map(key, found)) == sorted(expected)
    assert periodic_runs.mark_runs(docs.limit(0)).count() == 0


def spaced(words):
    return "\n ".join(words)
