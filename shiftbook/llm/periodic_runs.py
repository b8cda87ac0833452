"""Periodic runs: stretches of words that repeat themselves, such as looped lines or stuck templates.

A run of period q is a longest stretch in which words q apart are equal. The
texts of a batch become one row of word numbers, with a number of its own
between neighbours, so nothing found can reach over the edge of a text. For
each period the words on a grid are compared with those one period later; the
grid is so wide that every long enough run holds a point of it. The harmonic
series keeps the number of points near n log n. From a point with equal words
the run is measured to both sides by longest common extensions.

An extension compares a few words until both places lie in a difference
cover, a set of residues which holds every difference. Only suffixes that
start there are sorted. The rest is one range minimum over their common
prefixes.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Residues modulo MODULUS; every difference modulo MODULUS is one between two of them.
MODULUS = 31
COVER = (1, 5, 11, 24, 25, 27)
# Texts are handled together up to this many words; a longer text is handled alone.
BATCH_WORDS = 200_000
MIN_WORDS = 12

RUNS = "array<struct<start:long,length:long,period:long>>"


class Extensions:
    """Longest common extensions within a sequence of numbers, to the right.

    Two places that are compared must differ before the sequence ends.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        in_cover = np.isin(np.arange(MODULUS), COVER)
        self._member = [next(a for a in COVER if in_cover[(a + d) % MODULUS]) for d in range(MODULUS)]

    @cached_property
    def _sorted(self) -> tuple[np.ndarray, list[np.ndarray]]:
        """The rank of every sampled place, and a sparse table of the minima of common prefixes between ranks."""
        n = len(self.words)
        places = np.flatnonzero(np.isin(np.arange(n) % MODULUS, COVER))
        index = np.full(n + MODULUS, len(places))
        index[places] = np.arange(len(places))
        padded = np.concatenate([self.words + 1, np.zeros(MODULUS, self.words.dtype)]).astype(">u4")
        blocks = np.lib.stride_tricks.sliding_window_view(padded, MODULUS)[places]
        keys = np.ascontiguousarray(blocks).view(np.dtype((np.void, 4 * MODULUS))).ravel()
        names = np.unique(keys, return_inverse=True)[1]
        later = np.append(index[places + MODULUS], len(places))  # the sample one block later; the last one stands for the end
        levels, steps = [np.append(names, -1)], [later]
        while levels[-1].max() + 1 < len(places):  # double the compared length until no two samples are alike
            name, step = levels[-1], steps[-1]
            pairs = name[:-1] * np.int64(len(places) + 1) + name[step[:-1]] + 1
            levels.append(np.append(np.unique(pairs, return_inverse=True)[1], -1))
            steps.append(step[step])
        rank = levels[-1][:-1]
        order = np.empty_like(rank)
        order[rank] = np.arange(len(rank))
        left, right = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(left), np.int64)
        for level in reversed(range(len(levels))):
            same = (levels[level][left] == levels[level][right]) & (left < len(places)) & (right < len(places))
            shared[same] += MODULUS << level
            left[same], right[same] = steps[level][left[same]], steps[level][right[same]]
        ends = np.append(places, n)
        shared += self._equal_words(ends[left], ends[right], np.full(len(left), MODULUS))
        minima = [shared]
        while 2 ** len(minima) <= len(shared):
            half = 2 ** (len(minima) - 1)
            minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))
        by_place = np.zeros(n, np.int64)
        by_place[places] = rank
        return by_place, minima

    def _equal_words(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray) -> np.ndarray:
        """How many words are equal from ``a`` and ``b`` on, up to ``limit``."""
        found, active = limit.copy(), np.flatnonzero(limit)
        for step in range(int(limit.max(initial=0))):
            x, y = a[active] + step, b[active] + step
            inside = np.maximum(x, y) < len(self.words)
            same = inside.copy()
            same[inside] = self.words[x[inside]] == self.words[y[inside]]
            found[active[~same]] = step
            active = active[same]
            active = active[limit[active] > step + 1]
            if not len(active):
                break
        return found

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For each pair of different places, the number of equal words from there on."""
        member = np.array(self._member)[(b - a) % MODULUS]
        near = (member - a) % MODULUS
        found = self._equal_words(a, b, near)
        far = np.flatnonzero(found == near)
        if len(far):
            rank, minima = self._sorted
            x, y = rank[a[far] + near[far]], rank[b[far] + near[far]]
            low, high = np.minimum(x, y), np.maximum(x, y)
            size = np.frexp(high - low)[1] - 1
            for level in np.unique(size):
                at = size == level
                rest = np.minimum(minima[level][low[at]], minima[level][high[at] - (1 << level)])
                found[far[at]] += rest
        return found


def find_runs(texts: list[np.ndarray], min_words: int = MIN_WORDS) -> pd.DataFrame:
    """Every run of at least ``min_words`` words and two periods in each sequence: text, start, length, period."""
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    by_size = np.argsort(-sizes, kind="stable")
    first = max((int(t.max(initial=0)) for t in texts), default=0) + 1
    row = [np.array([first])]
    for number, text in enumerate(by_size):
        row += [texts[text], np.array([first + 1 + number])]
    words = np.concatenate(row).astype(np.int64)
    sizes = sizes[by_size]
    starts = np.concatenate([[1], 1 + np.cumsum(sizes + 1)])
    places, periods = [], []
    for period in range(1, int(sizes.max(initial=0)) // 2 + 1):
        # Texts are sorted by length, those too short for a run of this period come last.
        end = starts[np.searchsorted(-sizes, -max(min_words, 2 * period), side="right")]
        step = max(period, min_words - period)
        equal = np.flatnonzero(words[: end - period : step] == words[period:end:step]) * step
        if len(equal):
            places.append(equal)
            periods.append(np.full(len(equal), period))
    if not places:
        return pd.DataFrame({c: np.empty(0, np.int64) for c in ("text", "start", "length", "period")})
    at, period = np.concatenate(places), np.concatenate(periods)
    right = Extensions(words)(at, at + period)
    left = Extensions(words[::-1])(len(words) - at - period, len(words) - at)
    long = left + right >= np.maximum(period, min_words - period)
    at, period, left, right = at[long], period[long], left[long], right[long]
    runs = pd.DataFrame({"start": at - left, "length": left + right + period, "period": period})
    # A multiple of a run's period marks the same stretch again.
    runs = runs.sort_values(["start", "length", "period"]).drop_duplicates(["start", "length"])
    text = np.searchsorted(starts, runs["start"], side="right") - 1
    runs["start"] -= starts[text]
    runs.insert(0, "text", by_size[text])
    return runs.sort_values(["text", "start", "period"], ignore_index=True)


def _collapsed(words: list[bytes], runs: pd.DataFrame) -> str:
    """The words without those that repeat what a run's first period said."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs["start"] + runs["period"], 1)
    np.add.at(edges, runs["start"] + runs["length"], -1)
    kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
    return b" ".join([words[i] for i in kept]).decode("utf-8")


def _batches(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    held, total = [], 0
    for text in texts:
        words = text.encode("utf-8").split() if text else []
        if held and total + len(words) > BATCH_WORDS:
            yield held
            held, total = [], 0
        held.append(words)
        total += len(words)
    if held:
        yield held


def mark_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS) -> DataFrame:
    """Per row of ``docs``: ``key``, its ``runs`` and the text ``collapsed`` to one period of each run.

    Words end at ASCII white space and are numbered from 0. Runs are sorted by
    start, then period; each has its smallest period, at least two periods and
    at least ``min_words`` words. Collapsed texts have one space between words.
    Null and empty texts have no runs and collapse to an empty text; repeated
    keys and null keys keep a row each; other columns are left out.
    """

    @F.pandas_udf(f"runs {RUNS}, collapsed string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, short = [], []
            for words in _batches(batch):
                numbers: dict[bytes, int] = defaultdict(count().__next__)
                rows = [np.fromiter(map(numbers.__getitem__, w), np.int64, len(w)) for w in words]
                runs = dict(iter(find_runs(rows, min_words).groupby("text")))
                for i, row in enumerate(words):
                    own = runs.get(i)
                    if own is None:
                        found.append([])
                        short.append(b" ".join(row).decode("utf-8"))
                    else:
                        found.append(own[["start", "length", "period"]].to_dict("records"))
                        short.append(_collapsed(row, own))
            yield pd.DataFrame({"runs": found, "collapsed": short})

    return docs.select(F.col(key), run(F.col(text)).alias("_found")).select(key, "_found.runs", "_found.collapsed")
