"""Toxicity by subword-bag embeddings: character n-gram vectors, averaged, into a linear softmax.

A word is the mean of the vectors of its character n-grams, so a misspelling
never seen shares most of its vector with the word it hides. A few toxic words
would drown in the average of a long text. Texts are therefore scored in
windows of ``SPAN`` words and take the score of their worst window. Labels
are given per text: training first lets every window carry its text's label,
then goes on with the worst window of each text only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.pieces import PieceCache

SPAN = 20
BUCKETS = 1 << 17
DIMENSIONS = 8
GRAMS = (3, 4, 5)
THRESHOLD = 0.7
FALSE_ALARM = 20


def words_of(text: str | None) -> list[str]:
    """Lower-cased words; a word repeated on the spot counts once, or one odd word could fill a window."""
    words = text.lower().split() if text else []
    return [w for w, before in zip(words, [None, *words]) if w != before]


def subwords(word: str) -> np.ndarray:
    """Buckets of the word's character n-grams and of the word itself; punctuation around it is dropped."""
    core = word.strip(".,;:!?\"'()[]{}<>*#%&$-_") or word
    marked = f"<{core}>"
    grams = [marked, *(marked[i : i + n] for n in GRAMS for i in range(len(marked) - n + 1))]
    return np.array([zlib.crc32(g.encode("utf-8")) % BUCKETS for g in grams])


@dataclass
class Model:
    """weights: what each n-gram adds to a window's log-odds, the product of its vector and the softmax layer."""

    weights: np.ndarray
    slope: float
    offset: float

    def window_scorer(self):
        """A function of text to the log-odds of its worst window, with a cache of word weights."""
        known = PieceCache(lambda w: float(self.weights[subwords(w)].mean()), limit=60_000)
        return lambda text: worst_window(np.array([known[w] for w in words_of(text)]))

    def scorer(self):
        """A function of text to score, 0 to 1."""
        worst = self.window_scorer()
        return lambda text: float(1 / (1 + np.exp(-np.clip(self.slope * worst(text) + self.offset, -30, 30))))


def worst_window(values: np.ndarray) -> float:
    """The largest mean over ``SPAN`` neighbouring words; shorter texts are filled up with zeros."""
    sums = np.concatenate([[0.0], np.cumsum(values)])
    if len(values) <= SPAN:
        return float(sums[-1]) / SPAN
    return float((sums[SPAN:] - sums[:-SPAN]).max()) / SPAN


def train(texts: list[str], labels: np.ndarray) -> Model:
    """Train on four toxic texts of five and half the clean ones, and place the threshold on the others.

    With only one label, or none, every text scores the label's share (0 without texts).
    """
    if len(set(labels.tolist())) < 2:
        share = float(labels.mean()) if len(labels) else 0.0
        return Model(np.zeros(BUCKETS), 0.0, float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    # Clean texts are the many, so their rare high scores matter most: half of them are kept for the threshold.
    place = np.zeros(len(texts), dtype=int)
    for label in (0, 1):
        place[labels == label] = np.arange((labels == label).sum())
    held = np.where(labels == 1, place % 5 == 4, place % 2 == 1)
    if len(set(labels[held].tolist())) < 2 or len(set(labels[~held].tolist())) < 2:
        held = np.zeros(len(texts), dtype=bool)
    weights = train_weights([t for t, h in zip(texts, held) if not h], labels[~held])
    judged = held if held.any() else ~held
    return calibrate(weights, [t for t, j in zip(texts, judged) if j], labels[judged])


def train_weights(texts: list[str], labels: np.ndarray, steps: int = 400, batch: int = 384, seed: int = 7) -> np.ndarray:
    """Train n-gram vectors and the softmax layer jointly by Adagrad; returns each n-gram's log-odds."""
    rng = np.random.default_rng(seed)
    number: dict[str, int] = {}
    words = [np.array([number.setdefault(w, len(number)) for w in words_of(t)], dtype=np.int64) for t in texts]
    grams = [subwords(w) for w in number]
    sizes = np.array([len(g) for g in grams])
    flat, starts = np.concatenate(grams), np.cumsum(sizes) - sizes
    vectors = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    layer = rng.normal(0, 0.5, (DIMENSIONS, 2))
    bias = np.zeros(2)
    squares = [np.full_like(x, 1e-6) for x in (vectors, layer, bias)]

    def word_values() -> np.ndarray:
        """Log-odds of each distinct word."""
        return np.add.reduceat((vectors @ (layer[:, 1] - layer[:, 0]))[flat], starts) / sizes

    def step(windows: list[np.ndarray], target: np.ndarray) -> None:
        nonlocal vectors, layer, bias
        member, count = np.concatenate(windows), np.array([len(w) for w in windows])
        which = np.repeat(np.arange(len(windows)), count)
        used = sizes[member]
        inner = np.arange(used.sum()) - np.repeat(np.cumsum(used) - used, used)
        ids = flat[np.repeat(starts[member], used) + inner]
        share = np.repeat(1 / (SPAN * used), used)
        owner = np.repeat(which, used)
        bag = np.stack(
            [np.bincount(owner, vectors[ids, d] * share, minlength=len(windows)) for d in range(DIMENSIONS)], axis=1
        )
        logits = bag @ layer + bias
        chance = np.exp(logits - logits.max(1, keepdims=True))
        chance /= chance.sum(1, keepdims=True)
        error = (chance - np.eye(2)[target]) / len(windows)
        back = error @ layer.T
        slopes = (
            np.stack([np.bincount(ids, back[owner, d] * share, minlength=BUCKETS) for d in range(DIMENSIONS)], axis=1),
            bag.T @ error,
            error.sum(0),
        )
        for value, slope, square, rate in zip((vectors, layer, bias), slopes, squares, (0.5, 0.2, 0.1)):
            square += slope**2
            value -= rate * slope / np.sqrt(square)

    def worst(values: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The window of the text with the largest mean."""
        if len(ids) <= SPAN:
            return ids
        sums = np.concatenate([[0.0], np.cumsum(values[ids])])
        at = int((sums[SPAN:] - sums[:-SPAN]).argmax())
        return ids[at : at + SPAN]

    filled = np.array([len(w) > 0 for w in words])
    groups = [np.flatnonzero(filled & (labels == label)) for label in (0, 1)]
    for phase in range(4):
        values = word_values()
        hardest = [worst(values, w) for w in words] if phase else None
        for _ in range(steps // 4):
            chosen = np.concatenate([rng.choice(g, batch // 2) for g in groups if len(g)])
            windows = []
            for i in chosen:
                ids = words[i]
                # Clean texts go on giving any of their windows half the time, so all their words stay clean.
                if phase and (labels[i] or rng.random() < 0.5):
                    windows.append(hardest[i])
                else:
                    at = rng.integers(0, max(1, len(ids) - SPAN + 1))
                    windows.append(ids[at : at + SPAN])
            step(windows, labels[chosen].astype(int))
    return vectors @ (layer[:, 1] - layer[:, 0])


def calibrate(weights: np.ndarray, texts: list[str], labels: np.ndarray) -> Model:
    """Place the score on texts that were not trained on.

    The score crosses THRESHOLD at the cut that finds most toxic texts, where
    a false alarm weighs as much as ``FALSE_ALARM`` misses: half-way between the two scores next to it.

    Word weights are first taken relative to the mean word of clean texts, so
    that the zeros which fill up a short text speak neither for nor against it.
    """
    words = [w for t, label in zip(texts, labels) if not label for w in words_of(t)] or [""]
    weights = weights - np.mean([weights[subwords(w)].mean() for w in sorted(set(words))])
    raw = Model(weights, 1.0, 0.0).window_scorer()
    tops = np.array([raw(t) for t in texts])
    cuts = np.unique(tops)
    cuts = np.concatenate([[cuts[0] - 1], (cuts[1:] + cuts[:-1]) / 2, [cuts[-1] + 1]])
    clean, toxic = np.sort(tops[labels == 0]), np.sort(tops[labels == 1])
    found = 1 - np.searchsorted(toxic, cuts) / max(1, len(toxic))
    alarms = 1 - np.searchsorted(clean, cuts) / max(1, len(clean))
    gain = found - FALSE_ALARM * alarms
    middle = float(cuts[gain.argmax()])
    slope = 4 / max(float(np.abs(tops - middle).mean()), 1e-6)
    return Model(weights, slope, float(np.log(THRESHOLD / (1 - THRESHOLD)) - slope * middle))


def fold(key: Column, folds: int) -> Column:
    """CRC-32 of the key's decimal text, modulo ``folds``."""
    return F.crc32(key.cast("string").cast("binary")) % folds


def fit(
    docs: DataFrame,
    labels: DataFrame,
    learn: Column,
    key: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
    per_label: int = 1_500,
    max_chars: int = 30_000,
) -> Model:
    """Learn from at most ``per_label`` toxic texts and twice as many clean ones, of up to ``max_chars`` characters.

    ``learn`` says which keys may be learnt from. The sample is fixed by a hash of the key.
    """
    known = labels.filter(learn).select(F.col(key), F.col(label).cast("int").alias("_label"))
    sized = docs.select(F.col(key), F.length(text).alias("_n")).filter(F.col("_n").between(1, max_chars))
    known = known.join(sized.select(key), key)
    picks = [known.filter(F.col("_label") == v).orderBy(F.xxhash64(key), key).limit((2 - v) * per_label) for v in (0, 1)]
    picked = picks[0].unionByName(picks[1]).dropDuplicates([key])
    rows = docs.select(key, text).join(F.broadcast(picked), key).select(key, text, "_label").collect()
    rows.sort(key=lambda r: (r[0], r[1] or ""))
    return train([r[1] for r in rows], np.array([r[2] for r in rows], dtype=int))


def toxicity_score(model: Model, text: Column) -> Column:
    """Score of a text column, 0 to 1; null reads as empty."""

    @F.pandas_udf("double")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for batch in texts:
            yield pd.Series([score(t) for t in batch], dtype="float64")

    return run(text)
