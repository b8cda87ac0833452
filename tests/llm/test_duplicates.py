"""Near-duplicates and benchmark passages, against brute force on small made-up texts."""

import random
import re

import numpy as np
import xxhash

from shiftbook.llm import decontaminate, simhash

WORDS = [f"w{i}" for i in range(400)]


def brute_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(len(words) - 3)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_of_near_copies(spark):
    rng, texts = random.Random(2), [None, "", "One", "one", "É x"]
    base = [rng.choice(WORDS) for _ in range(600)]
    for _ in range(60):  # a dense group: each differs from the base by one word
        copy = list(base)
        copy[rng.randrange(600)] = rng.choice(WORDS)
        texts.append(" ".join(copy))
    texts += [" ".join(rng.choice(WORDS) for _ in range(50)) for _ in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, fp int")
    rows = {r["doc_id"]: r for r in simhash.near_duplicates(docs).collect()}
    prints = np.array([brute_fingerprint(t) for t in texts], dtype=np.uint64)
    group = list(range(len(texts)))
    for _ in group:
        group = [min(group[j] for j in np.flatnonzero(np.bitwise_count(prints ^ prints[i]) <= 4)) for i in range(len(texts))]
    assert [rows[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [rows[i]["component_id"] for i in range(len(texts))] == group
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_every_pair_up_to_four_bits_is_linked(spark):
    rng = np.random.default_rng(4)
    fps = rng.integers(0, 2**63, 300, dtype=np.uint64)
    changed = fps.copy()
    for i in range(len(fps)):
        for bit in rng.choice(64, rng.integers(1, 5), replace=False):
            changed[i] ^= np.uint64(1) << np.uint64(bit)
    both = [(int(x),) for x in np.concatenate([fps, changed]).view(np.int64)]
    found = {frozenset(r) for r in simhash.links(spark.createDataFrame(both, "fp long")).collect()}
    assert found >= {frozenset((int(a), int(b))) for a, b in zip(fps.view(np.int64), changed.view(np.int64))}


def brute_hits(text, items):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        passage = split(passage)
        size = min(13, len(passage))
        windows = {tuple(passage[i : i + size]) for i in range(len(passage) - size + 1)} if size else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i : i + size]) in windows:
                hit |= set(range(i, i + size))
                found |= {str(item)} - {"None"}
    return len(words), len(hit), sorted(found)


def test_benchmark_passages(spark):
    rng = random.Random(5)
    some = lambda n: " ".join(rng.choice(WORDS[:60]) for _ in range(n))
    items = [(1, some(40)), (2, "Short item"), (3, some(13)), (4, None), (5, ""), (None, some(20)), (10, some(30)), (6, "the " * 15)]
    texts = [None, "", "short, ITEM!", some(500), "the " * 400]
    texts += [f"{some(30)} {items[i][1]} {some(200)}" for i in (0, 2, 5, 6)] + [items[0][1][:60], items[6][1]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, hits_ string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    for block_bytes in (32_000_000, 300):  # one block, and several passes
        rows = decontaminate.with_hits(docs, bench, block_bytes=block_bytes).collect()
        for r in rows:
            assert (r["hits"]["n_words"], r["hits"]["n_hit"], r["hits"]["items"]) == brute_hits(r["text"], items), r["doc_id"]
    assert decontaminate.contamination(docs, bench.limit(0)).filter("n_hit > 0").count() == 0
