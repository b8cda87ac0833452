"""Benchmark passages inside training texts, found by winnowed fingerprints.

Of every window of ``WINDOW`` words only the smallest hash of its k-grams is
kept. Both sides choose it alike, so any passage of at least one window that
a document shares with a benchmark item has a fingerprint in common with it:
nothing that long can be missed. Documents are matched with the items'
fingerprints where they lie; a hit is then extended to its window and compared
word by word, so chance hits never count. Items shorter than a window are
windows of their own length, with fingerprints of their own.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.session import materialize, new_run_folder

WINDOW = 13
GRAM = 5
# ASCII letters are lower-cased, digits and bytes above 0x7F kept; all else ends a word.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256)
)
HITS = "n_words long, n_hit long, hit binary, items array<string>"


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8").translate(WORD_BYTES).split() if text else []


def winnow(windows: np.ndarray) -> np.ndarray:
    """The smallest k-gram hash of each window; ``windows`` holds word numbers, one window a row."""
    gram = min(GRAM, windows.shape[1])
    hashes = np.zeros((len(windows), windows.shape[1] - gram + 1), dtype=np.uint64)
    for i in range(gram):
        hashes = hashes * np.uint64(0x9E3779B97F4A7C15) + windows[:, i : i + hashes.shape[1]].astype(np.uint64)
        hashes ^= hashes >> np.uint64(29)
    return (hashes * np.uint64(0xBF58476D1CE4E5B9)).min(axis=1)


class Benchmark:
    """Word numbers, windows and fingerprints of a block of benchmark items."""

    def __init__(self, items: list[tuple[str | None, str | None]], window: int = WINDOW):
        self.numbers: dict[bytes, int] = {}
        self.windows: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = words_of(text)
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words], dtype=np.int32)
            size = min(window, len(ids))
            for at in range(len(ids) - size + 1 if size else 0):
                self.windows[size][ids[at : at + size].tobytes()].add(item)
        self.prints = {
            size: np.unique(winnow(np.frombuffer(b"".join(found), dtype=np.int32).reshape(-1, size)))
            for size, found in self.windows.items()
        }

    def find(self, ids: np.ndarray) -> Iterator[tuple[int, int, set]]:
        """(start, size, items) of every benchmark window in a run of word numbers (0: not in the benchmark)."""
        unknown = np.concatenate([[0], np.cumsum(ids == 0)])
        for size, prints in self.prints.items():
            starts = np.flatnonzero(unknown[size:] == unknown[:-size])
            for some in np.array_split(starts, len(starts) // 100_000 + 1):
                windows = ids[some[:, None] + np.arange(size)]
                hit = np.isin(winnow(windows), prints) if len(some) else []
                for start, window in zip(some[hit], windows[hit]):
                    items = self.windows[size].get(window.tobytes())
                    if items is not None:
                        yield int(start), size, items


def _mark(benchmark: Benchmark, texts: list, before: list) -> pd.DataFrame:
    """Hit words and items of each text, joined to what earlier blocks of the benchmark found."""
    words = [words_of(t) for t in texts]
    numbers = [np.fromiter(map(benchmark.numbers.get, w, repeat(0)), np.int32, len(w)) for w in words]
    gap = np.zeros(1, dtype=np.int32)  # no window reaches from one text into the next
    ends = np.cumsum([len(w) + 1 for w in words])
    edges = np.zeros(int(ends[-1]) + 1, dtype=np.int32)
    items: dict[int, set] = defaultdict(set)
    for start, size, found in benchmark.find(np.concatenate([x for n in numbers for x in (n, gap)])):
        edges[start] += 1
        edges[start + size] -= 1
        items[int(np.searchsorted(ends, start, side="right"))] |= found
    hit = np.cumsum(edges) > 0
    rows = []
    for i, (w, end, old) in enumerate(zip(words, ends, before)):
        own, found = hit[end - 1 - len(w) : end - 1], items.get(i, set()) - {None}
        if old is not None:
            own = own | np.unpackbits(np.frombuffer(old["hit"], np.uint8), count=len(w)).astype(bool)
            found = found | set(old["items"])
        rows.append((len(w), int(own.sum()), np.packbits(own).tobytes(), sorted(found)))
    return pd.DataFrame(rows, columns=["n_words", "n_hit", "hit", "items"])


def _marker(items: list[tuple[str | None, str | None]]):
    """A column function of (text, hits so far) that adds the hits of one block of items."""

    @F.pandas_udf(HITS)
    def mark(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        known = Benchmark(items)
        for texts, before in batches:
            texts = texts.tolist()
            old = [r if r["hit"] is not None else None for r in before.to_dict("records")]
            done = [_mark(known, texts[i : i + 500], old[i : i + 500]) for i in range(0, len(texts), 500)]
            yield pd.concat(done) if done else pd.DataFrame(columns=["n_words", "n_hit", "hit", "items"])

    return mark


def with_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    hits: str = "hits",
    block_bytes: int = 32_000_000,
) -> DataFrame:
    """``docs`` with a struct column ``hits``: n_words, n_hit, hit (a bitmap of words) and items (ids as text).

    The benchmark goes to the workers in blocks of about ``block_bytes`` of
    text, whatever its size: one pass over the documents per block, each
    adding to the hits before it. Items with a null id mark words but are not
    listed; null texts have no words.
    """
    items = benchmark.select(F.col(item).cast("string").alias("i"), F.col(item_text).alias("t")).filter("t is not null")
    size = items.agg(F.coalesce(F.sum(F.octet_length("t")), F.lit(0))).first()[0]
    blocks = int(size // block_bytes) + 1
    folder = new_run_folder(docs.sparkSession, "decontaminate")
    marked = docs.withColumn(hits, F.lit(None).cast(f"struct<{', '.join(f.replace(' ', ': ', 1) for f in HITS.split(', '))}>"))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("i", "t"), F.lit(blocks)) == block)
        mark = _marker([(r["i"], r["t"]) for r in part.collect()])
        marked = marked.withColumn(hits, mark(F.col(text), F.col(hits)))
        if block < blocks - 1:
            marked = materialize(marked, folder, f"block={block}")
    return marked


def is_contaminated(hits: str = "hits", share: int = 20) -> F.Column:
    """True when at least one word in ``share`` lies in a benchmark window."""
    return (F.col(hits)["n_hit"] > 0) & (F.col(hits)["n_hit"] * share >= F.col(hits)["n_words"])


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: key, n_words, n_hit, n_items, items_sha256 and contaminated."""
    marked = with_hits(docs.select(F.col(key), F.col(text).alias("_text")), benchmark, "_text")
    return marked.select(
        key,
        "hits.n_words",
        "hits.n_hit",
        F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
