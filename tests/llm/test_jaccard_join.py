"""The Jaccard join against brute force on small made-up texts."""

import random
import re

import numpy as np
import pytest

from shiftbook.llm import jaccard_join


def brute_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def brute(texts):
    """(set size, least index reachable) of every text."""
    sets = [brute_set(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return [(len(s), find(i)) for i, s in enumerate(sets)]


def changed(rng, words, times):
    words = list(words)
    for _ in range(times):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return words


def made_up_texts(rng):
    some = lambda n: [f"w{rng.randrange(900)}" for _ in range(n)]
    texts = [None, "", " \n", "One", "one", "a b c d e", "A b  c d e", "a b c d e f", "loop " * 50, "loop " * 9]
    passage = some(60)  # very common, yet only a part of each text
    texts += [" ".join(some(rng.randrange(20, 150)) + passage + some(30)) for _ in range(50)]
    base = some(120)  # a large group of near copies, not all of them linked with each other
    texts += [" ".join(changed(rng, base, rng.randrange(5))) for _ in range(70)]
    for size in range(5, 24):  # short texts just at the limit
        short = some(size)
        texts += [" ".join(short), " ".join(short + some(1)), " ".join(short[1:])]
    for _ in range(30):
        one = some(rng.randrange(30, 400))
        texts += [" ".join(one), " ".join(changed(rng, one, len(one) // 50)), " ".join(one)]
    return texts


@pytest.mark.parametrize("rare", [12, 2])
def test_groups_of_similar_documents(spark, monkeypatch, rare):
    monkeypatch.setattr(jaccard_join, "RARE", rare)
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", 10 * rare)
    monkeypatch.setattr(jaccard_join, "PIVOTS", 1)
    texts = made_up_texts(random.Random(rare))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, n string")
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.similar_documents(docs.repartition(3)).collect()}
    assert [found[i] for i in range(len(texts))] == brute(texts)


def test_odd_rows(spark):
    rows = [(None, "a b c d e f g"), (7, "a b c d e f g"), (7, "a b c d e f g"), (None, "alone"), (3, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(map(tuple, jaccard_join.similar_documents(docs).collect()), key=str)
    assert found == sorted([(None, 3, 7), (7, 3, 7), (7, 3, 7), (None, 1, None), (3, 0, 3), (None, 0, None)], key=str)
    assert jaccard_join.similar_documents(docs.limit(0)).count() == 0


def test_linked_sets_share_a_combination():
    rng = np.random.default_rng(8)
    for _ in range(3000):
        n = int(rng.integers(1, 60))
        a = rng.integers(0, 2**62, n)
        gone = int(rng.integers(0, jaccard_join.allowed_missing(n) + 1))
        added = 0
        while 100 * (n - gone) >= 80 * (n + added + 1) and rng.random() < 0.9:
            added += 1
        b = np.concatenate([a[gone:], rng.integers(0, 2**62, added)])
        assert len(np.intersect1d(jaccard_join.combinations(a), jaccard_join.combinations(b)))


def test_only_likely_pairs_and_wanted_texts_travel(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-(2**63), 2**63, 300)
    near, half = base.copy(), base.copy()
    near[:30], half[:150] = rng.integers(-(2**63), 2**63, 30), rng.integers(-(2**63), 2**63, 150)
    rows = [(i, 300, jaccard_join.parity_bits(t).tolist()) for i, t in enumerate([base, near, half])]
    sets = spark.createDataFrame(rows, "id long, n long, parity array<long>")
    pairs = spark.createDataFrame([(0, 1), (0, 2), (1, 2)], "a long, b long")
    assert [tuple(r) for r in jaccard_join._likely(pairs, sets).collect()] == [(0, 1)]

    hashes = spark.range(2_000).selectExpr("id", "xxhash64(id) AS text_hash")
    wanted = hashes.filter("id % 10 = 0")
    passed = {r["id"] for r in hashes.filter(jaccard_join._may_be_in(wanted, hashes["text_hash"])).collect()}
    assert set(range(0, 2_000, 10)) <= passed and len(passed) < 220
