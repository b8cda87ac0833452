"""Text probabilities by a hashed maximum-entropy model with a class-factored softmax.

A word's chance after the two words before it is the chance of its class times
that of the word within its class. Both are maximum-entropy models: the share
by the words' own counts, raised by one weight for each feature found in the
training texts. Features join the class or the word with the word before and
with both words before, and the class also with the word two places before (a
skip). Words stand in them as 16-bit leaves: a frequent word has its own, all
others are hashed. Chances add up to one after any words.

Tokens are dealt to blocks by the words before them: by the last one, and
after a frequent word also by the group that the word before it falls into.
That group is then part of the feature. So a block holds all tokens of all
texts that share its features, and every count is complete. Blocks are trained
by gradient updates and score their tokens apart from each other, and no
weight is sent anywhere. The more tokens there are, the more blocks and weights.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.frequent import commonest
from shiftbook.session import materialize, new_run_folder

SMOOTH = 0.1
END = b""  # no word is empty
# The most frequent words have a leaf of their own; all others share the rest of the leaves by their hashes.
OWN_LEAVES, SHARED_LEAVES = 3 << 14, 1 << 14
LEAVES = OWN_LEAVES + SHARED_LEAVES
SEED = 42
# Taken off every feature's count, as what was found once is found less often again.
DISCOUNT = 0.5
# Neighbouring leaves form a class, so words of one class are about as frequent.
CLASSES = 16
CLASS_LEAVES = LEAVES // CLASSES
# Gains are added up in spans of so many neighbouring documents.
SPAN_BITS = 13
# A block's tokens are unpacked so many at a time, as those after one pair of words all lie in one block.
UNPACKED = 1_000_000


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A-Z lower-cased, then the end token."""
    return [*text.encode("utf-8").lower().split(), END] if text else [END]


def count_words(texts: DataFrame, text: str = "text", held: int = 300_000) -> DataFrame:
    """(word, c) over all texts; tasks add up what they hold before it is shuffled."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[bytes] = Counter()

        def rows() -> pd.DataFrame:
            return pd.DataFrame({"word": list(counts.keys()), "c": np.array(list(counts.values()), dtype="int64")})

        for batch in batches:
            for t in batch["t"]:
                counts.update(words_of(t))
                if len(counts) > held:
                    yield rows()
                    counts.clear()
        yield rows()

    return texts.select(F.col(text).alias("t")).mapInPandas(count, "word binary, c long").groupBy("word").agg(F.sum("c").alias("c"))


def shared_leaf(word: bytes) -> int:
    """The leaf of a word without one of its own: the same hash as Spark's ``xxhash64``."""
    return OWN_LEAVES + xxhash.xxh64_intdigest(word, SEED) % SHARED_LEAVES


class Lexicon:
    """Leaves and log-counts of the frequent words, given most frequent first."""

    def __init__(self, words: bytes, counts: np.ndarray):
        frequent = words.split(b" ") if len(counts) else []
        self.place = {w: i for i, w in enumerate(frequent)}
        self.leaves = np.array([i if i < OWN_LEAVES else shared_leaf(w) for i, w in enumerate(frequent)], dtype=np.uint16)
        self.log_counts = np.log10(counts + SMOOTH)

    def look_up(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(leaf, place among the frequent words or -1) of each word."""
        place = np.fromiter(map(self.place.get, words, repeat(-1)), np.int64, len(words))
        leaves = self.leaves[place] if len(self.place) else np.zeros(len(words), np.uint16)
        for i in np.flatnonzero(place < 0).tolist():
            leaves[i] = shared_leaf(words[i])
        return leaves, place


def leaf_masses(counts: DataFrame, lexicon: Lexicon, top: np.ndarray) -> np.ndarray:
    """Smoothed count of every leaf's words; the shared leaves have room for one unseen word together.

    ``top`` holds the counts of the lexicon's words, in its order.
    """
    mass = np.zeros(LEAVES)
    # Spark's hash is signed, but the number of shared leaves is a power of two, so the low bits are the same.
    leaf = F.xxhash64("word").bitwiseAND(F.lit(SHARED_LEAVES - 1).cast("long")) + OWN_LEAVES
    words = np.zeros(LEAVES, dtype=np.int64)
    for row in counts.groupBy(leaf.alias("leaf")).agg(F.sum("c").alias("c"), F.count("c").alias("n")).collect():
        mass[row["leaf"]], words[row["leaf"]] = row["c"], row["n"]
    own = top[:OWN_LEAVES]
    for word, c in zip(lexicon.place, own):
        mass[shared_leaf(word)] -= c
        words[shared_leaf(word)] -= 1
    mass[: len(own)], words[: len(own)] = own, 1
    mass += SMOOTH * words
    mass[OWN_LEAVES:] += SMOOTH / SHARED_LEAVES
    return mass


def step(weights: np.ndarray, found: np.ndarray, expected: np.ndarray, sharing: int) -> np.ndarray:
    """``weights`` after one gradient update: found less expected counts, over the curvature.

    ``found`` counts are discounted, and weights stay at zero or above, so a
    feature that was never found has no weight. ``sharing`` features are
    updated at once and share the way.
    """
    goal = np.maximum(found - DISCOUNT, 0)
    moved = weights + (goal - expected) / (np.maximum(expected, goal / 4) + 1e-9) / sharing
    return np.where(goal > 0, np.clip(moved, 0, 25), 0)


def log_chances(grams: np.ndarray, times: np.ndarray, mass: np.ndarray, passes: int = 4) -> np.ndarray:
    """Log-chance of every gram's leaf after the two leaves before it, learnt from the grams themselves.

    ``grams`` are distinct and sorted: the leaf before, the one before that
    and the leaf itself, 16 bits each. ``times`` tells how often each was
    found in training texts, 0 for those of other texts only.
    """
    leaf = (grams & np.uint64(0xFFFF)).astype(np.int64)
    group = leaf // CLASS_LEAVES
    class_mass = mass.reshape(CLASSES, CLASS_LEAVES).sum(1)
    share = mass[leaf] / class_mass[group]

    def numbered(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of every value's run in sorted ``values``, and where the runs start."""
        first = np.diff(values, prepend=~values[:1]) != 0
        return np.cumsum(first) - 1, np.flatnonzero(first)

    pair, pair_at = numbered(grams >> np.uint64(16))
    before, before_at = numbered(grams >> np.uint64(32))
    skips, skip = np.unique(grams[pair_at] >> np.uint64(16) & np.uint64(0xFFFF), return_inverse=True)
    choice, choice_at = numbered(pair * CLASSES + group)  # a class after a pair of words
    follower, word = np.unique(before << 16 | leaf, return_inverse=True)  # a word after one word
    pair_before, choice_pair, choice_class = before[pair_at], pair[choice_at], group[choice_at]
    choice_cell = pair_before[choice_pair] * CLASSES + choice_class
    skip_cell = skip[choice_pair] * CLASSES + choice_class
    cell = (follower >> 16) * CLASSES + (follower & 0xFFFF) // CLASS_LEAVES
    follower_share = mass[follower & 0xFFFF] / class_mass[(follower & 0xFFFF) // CLASS_LEAVES]
    cells, skip_cells = len(before_at) * CLASSES, len(skips) * CLASSES
    add = lambda index, values, size: np.bincount(index, values, size)

    # Words of a class, by the word before and by both words before.
    n_choice, n_word = add(choice, times, len(choice_at)), add(word, times, len(follower))
    one, both = np.zeros(len(follower)), np.zeros(len(grams))
    for last in [False] * passes + [True]:
        raised = follower_share * np.exp(one)
        extra = raised[word] * np.expm1(both)
        norm = (1 + add(cell, raised - follower_share, cells))[choice_cell] + add(choice, extra, len(choice_at))
        if last:
            break
        ratio = n_choice / norm
        expected = add(choice_cell, ratio, cells)[cell] * raised + add(word, ratio[choice] * extra, len(follower))
        expected_both = ratio[choice] * (raised[word] + extra)
        one, both = step(one, n_word, expected, 2), step(both, times, expected_both, 2)
    chances = np.log((raised[word] + extra) / norm[choice])

    # Classes, by the word before, by the word two places before, and by both.
    n_pair = add(pair, times, len(pair_at))
    n_one, n_skip = add(choice_cell, n_choice, cells), add(skip_cell, n_choice, skip_cells)
    one, two, both = np.zeros(cells), np.zeros(skip_cells), np.zeros(len(choice_at))
    prior = np.tile(class_mass / class_mass.sum(), len(before_at))
    by_skip = np.argsort(skip, kind="stable")
    skip_starts = np.flatnonzero(np.diff(skip[by_skip], prepend=-1))
    pair_starts = np.flatnonzero(np.diff(pair_before, prepend=-1))
    for last in [False] * passes + [True]:
        left, right = prior * np.exp(one), np.exp(two)
        rows, columns = left.astype(np.float32).reshape(-1, CLASSES), right.astype(np.float32).reshape(-1, CLASSES)
        plain = left[choice_cell] * right[skip_cell]
        extra = plain * np.expm1(both)
        rows, columns = rows.take(pair_before, 0), columns.take(skip, 0)
        norm = np.einsum("ij,ij->i", rows, columns) + add(choice_pair, extra, len(pair_at))
        if last:
            break
        ratio = n_pair / norm
        for side in (rows, columns):
            side *= ratio.astype(np.float32)[:, None]
        expected = left * np.add.reduceat(columns, pair_starts).ravel() + add(choice_cell, ratio[choice_pair] * extra, cells)
        expected_skip = right * np.add.reduceat(rows.take(by_skip, 0), skip_starts).ravel()
        expected_skip += add(skip_cell, ratio[choice_pair] * extra, skip_cells)
        expected_both = ratio[choice_pair] * (plain + extra)
        one, two = step(one, n_one, expected, 3), step(two, n_skip, expected_skip, 3)
        both = step(both, n_choice, expected_both, 3)
    return chances + np.log((plain + extra) / norm[choice_pair])[choice]


def deal_tokens(docs: DataFrame, parts: np.ndarray, start: int, blocks: int, held: int = 2_000_000) -> DataFrame:
    """(block, first, tokens): the tokens of each block, packed for up to 32,768 neighbouring documents at a time.

    ``docs`` has ``row``, ``held_out`` and ``leaves``. A leaf's ``parts``
    tells over how many blocks the words after it are spread, by the word
    before it; ``start`` is the leaf that stands for the words before a text.
    """

    def pack(group: list[tuple[int, bool, np.ndarray]]) -> pd.DataFrame:
        sizes = [len(w) for _, _, w in group]
        leaf = np.concatenate([w for _, _, w in group])
        heads = np.cumsum([0, *sizes[:-1]])
        before = np.concatenate([leaf[:1], leaf[:-1]])
        before[heads] = start
        skip = np.concatenate([before[:1], before[:-1]])
        skip[heads] = start
        first = group[0][0]
        doc = np.repeat([row - first for row, _, _ in group], sizes)
        learnt = np.repeat([not held_out for _, held_out, _ in group], sizes)
        part = (skip.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)).astype(np.int64) % parts[before]
        mixed = (before.astype(np.uint64) << np.uint64(32) | part.astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        block = (mixed >> np.uint64(33)).astype(np.int64) % blocks
        order = np.argsort(block, kind="stable")
        packed = np.stack([doc << 1 | learnt, before, skip, leaf]).astype(np.uint16)[:, order]
        found, starts = np.unique(block[order], return_index=True)
        return pd.DataFrame({"block": found, "first": first, "tokens": [p.tobytes() for p in np.split(packed, starts[1:], axis=1)]})

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, size = [], 0
        for batch in batches:
            for row, held_out, leaves in batch.itertuples(index=False):
                if group and (size > held or not 0 <= row - group[0][0] < 1 << 15):
                    yield pack(group)
                    group, size = [], 0
                group.append((row, held_out, np.frombuffer(leaves, np.uint16)))
                size += len(group[-1][2])
        if group:
            yield pack(group)

    return docs.select("row", "held_out", "leaves").mapInPandas(deal, "block long, first long, tokens binary")


def unpacked(tokens: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(row, learnt, gram) of a block's tokens, about ``UNPACKED`` at a time."""
    sizes = tokens["tokens"].map(len).to_numpy() // 8
    for _, some in tokens.groupby(np.cumsum(sizes) // UNPACKED):
        arrays = [np.frombuffer(t, np.uint16).reshape(4, -1) for t in some["tokens"]]
        row = np.concatenate([first + (a[0] >> 1).astype(np.int64) for first, a in zip(some["first"], arrays)])
        learnt, before, skip, leaf = (np.concatenate(a) for a in zip(*((a[0] & 1, *a[1:]) for a in arrays)))
        yield row, learnt, before.astype(np.uint64) << np.uint64(32) | skip.astype(np.uint64) << np.uint64(16) | leaf


def block_gains(tokens: pd.DataFrame, mass: np.ndarray, total: float) -> pd.DataFrame:
    """(span, gains): train one block and add up, for each of its documents, what its words gain over the unigram model.

    Documents are packed by spans of 8,192 neighbouring rows: their places in the span, then their gains.
    """
    counted = []
    for _, learnt, keys in unpacked(tokens):
        found, place = np.unique(keys, return_inverse=True)
        counted.append((found, np.bincount(place, learnt, len(found)), place.astype(np.int32)))
    grams, place = np.unique(np.concatenate([found for found, *_ in counted]), return_inverse=True)
    gains = log_chances(grams, np.bincount(place, np.concatenate([times for _, times, _ in counted]), len(grams)), mass)
    gains = (gains - np.log(mass[(grams & np.uint64(0xFFFF)).astype(np.int64)] / total)) / np.log(10)
    packed = []
    for (row, *_), (found, _, place) in zip(unpacked(tokens), counted):
        rows, place_of_row = np.unique(row, return_inverse=True)
        sums = np.bincount(place_of_row, gains[np.searchsorted(grams, found)][place], len(rows)).astype(np.float32)
        spans, starts = np.unique(rows >> SPAN_BITS, return_index=True)
        places = (rows & (1 << SPAN_BITS) - 1).astype(np.uint16)
        packed += [(s, p.tobytes() + g.tobytes()) for s, p, g in zip(spans, np.split(places, starts[1:]), np.split(sums, starts[1:]))]
    return pd.DataFrame(packed, columns=["span", "gains"])


def add_gains(packed: pd.DataFrame) -> pd.DataFrame:
    """(row, gain) of one span's documents, over all blocks."""
    total, seen = np.zeros(1 << SPAN_BITS), np.zeros(1 << SPAN_BITS, dtype=bool)
    for gains in packed["gains"]:
        size = len(gains) // 6
        places = np.frombuffer(gains, np.uint16, size)
        total[places] += np.frombuffer(gains, np.float32, size, offset=2 * size)
        seen[places] = True
    places = np.flatnonzero(seen)
    return pd.DataFrame({"row": (int(packed["span"].iloc[0]) << SPAN_BITS) + places, "gain": total[places]})


def score_texts(
    docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text", frequent: int = 200_000, block_tokens: int = 500_000
) -> DataFrame:
    """Log10 probability of every whole text, learnt from those for which ``learn`` holds.

    Columns: key, held_out, n_tokens, n_known, train_tokens, base_score (the
    smoothed unigram model) and score (this model). Null and empty texts have
    the end token alone. Texts learnt from score higher than unseen ones, as
    their own words were counted; compare texts of one kind only.

    Counts of the ``frequent`` commonest words go to every worker; all other
    words are joined with the full table of counts, summed per document first.
    A block trains on about ``block_tokens`` tokens.
    """
    folder = new_run_folder(docs.sparkSession, "language-model")
    learning = docs.filter(F.coalesce(learn, F.lit(True)))
    counts = materialize(count_words(learning, text), folder, "counts")
    total, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("c")).first()
    top = commonest(counts.filter("length(word) <= 40"), "c", frequent)
    blob, top_counts = b" ".join(bytes(r["word"]) for r in top), np.array([r["c"] for r in top], dtype=np.float64)
    smooth_total = total + SMOOTH * (distinct + 1)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lexicon = Lexicon(blob, top_counts)
        for batch in batches:
            rows = []
            for k, held_out, t in batch.itertuples(index=False):
                words = words_of(t)
                leaves, place = lexicon.look_up(words)
                known = place >= 0
                rare = Counter(words[i] for i in np.flatnonzero(~known).tolist())
                logs = float(lexicon.log_counts[place[known]].sum())
                rows.append((k, held_out, len(words), int(known.sum()), logs, leaves.tobytes(), list(rare.keys()), list(rare.values())))
            yield pd.DataFrame(rows, columns=["k", "held_out", "n_tokens", "known", "logs", "leaves", "words", "times"])

    kind = docs.schema[key].dataType.simpleString()
    scored = docs.select(F.col(key).alias("k"), (~F.coalesce(learn, F.lit(True))).alias("held_out"), F.col(text).alias("t"))
    scored = scored.mapInPandas(
        score, f"k {kind}, held_out boolean, n_tokens long, known long, logs double, leaves binary, words array<binary>, times array<long>"
    )
    scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()), folder, "scored")
    rare = scored.select("row", F.explode(F.arrays_zip("words", "times")).alias("w")).select(
        "row", F.col("w.words").alias("word"), F.col("w.times").alias("times")
    )
    rare = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum(F.when(F.col("c") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        F.sum(F.col("times") * F.log10(F.coalesce("c", F.lit(0)) + F.lit(SMOOTH))).alias("rare_logs"),
    )
    lexicon = Lexicon(blob, top_counts)
    mass, start = leaf_masses(counts, lexicon, top_counts), int(lexicon.look_up([END])[0][0])
    tokens = scored.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    blocks = 1 + tokens // block_tokens
    # A word's followers fill about an eighth of a block; more only after a very frequent pair of words.
    parts = 1 + (mass * (tokens / max(total, 1)) * 8 // block_tokens).astype(np.int64)
    dealt = deal_tokens(scored, parts, start, blocks).repartition(blocks, "block")
    trained = dealt.groupBy("block").applyInPandas(lambda t: block_gains(t, mass, smooth_total), "span long, gains binary")
    gained = trained.groupBy("span").applyInPandas(add_gains, "row long, gain double")
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    norm = F.col("n_tokens") * float(np.log10(smooth_total))
    return scored.drop("words", "times", "leaves").join(rare, "row", "left").join(gained, "row").select(
        F.col("k").alias(key),
        "held_out",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (logs - norm).alias("base_score"),
        (logs - norm + F.col("gain")).alias("score"),
    )
