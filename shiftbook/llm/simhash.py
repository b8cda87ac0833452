"""SimHash near-duplicates through deletion-variant signatures.

Two 64-bit fingerprints that differ in at most four bits, cut into three
segments, have a segment in which they differ by one bit at most. So every
fingerprint is indexed under each segment with one bit left out in turn (64
keys in all). Linked fingerprints then meet under an equal key, where the
full distance is checked. Three segments of 21 or 22 bits keep the keys far
longer than the five segments an exact match would need.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.components import connected_components
from shiftbook.session import materialize, new_run_folder

SEED = 42
MAX_BITS = 4
# First bit and width of each segment.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
# Buckets up to this size are compared pair by pair, larger ones by a search that leaves out what it has reached.
SMALL_BUCKET = 12


def fingerprint(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of the text's word shingles, repeats included; 0 when there are no words.

    Letters A-Z are lower-cased, words end at ASCII white space, and each
    shingle is hashed by XXH64. A bit is set when over half the hashes have it.
    """
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) > shingle_words else [words]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, SEED) for s in map(b" ".join, shingles)], dtype=np.uint64)
    total = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 255):  # sums of 255 bits fit one byte
        bits = np.unpackbits(hashes[at : at + 255].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        total += np.add.reduce(bits, axis=0, dtype=np.uint8)
    return int(np.packbits(2 * total > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4) -> DataFrame:
    """(key, fp) with the fingerprint of every whole text as a signed long; null texts count as empty."""

    @F.pandas_udf("long")
    def run(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch], dtype=np.uint64).view(np.int64))

    return docs.select(F.col(key), run(F.col(text)).alias("fp"))


def variants(prints: DataFrame) -> DataFrame:
    """(variant, fp): each fingerprint under its 64 one-wildcard segment keys."""
    keys = []
    for first, width in SEGMENTS:
        segment = F.shiftrightunsigned(F.col("fp"), first).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
        for bit in range(width):
            kept = segment.bitwiseAND(F.lit(~(1 << bit)).cast("long"))
            keys.append(kept + F.lit((first + bit) << 22).cast("long"))
    return prints.select(F.explode(F.array(*keys)).alias("variant"), "fp")


def _small_links(variant: np.ndarray, fp: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs inside runs of equal ``variant``, all of them at most SMALL_BUCKET long."""
    for step in range(1, SMALL_BUCKET):
        near = np.flatnonzero(variant[step:] == variant[:-step])
        if not len(near):
            return
        near = near[np.bitwise_count(fp[near] ^ fp[near + step]) <= max_bits]
        yield fp[near], fp[near + step]


def _large_links(fp: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join one large bucket's fingerprints as all its links would: a spanning forest.

    Each fingerprint is compared once with those not reached yet. In a group
    of near copies most are reached at once, so the work stays near linear.
    """
    waiting, left = [], fp
    while len(left) or waiting:
        if not waiting:
            waiting, left = [left[0]], left[1:]
        at = waiting.pop()
        linked = np.bitwise_count(left ^ at) <= max_bits
        if linked.any():
            reached, left = left[linked], left[~linked]
            yield np.full(len(reached), at), reached
            waiting.extend(reached)


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(a, b) pairs of distinct fingerprints that connect everything within ``max_bits`` of each other.

    ``prints`` has one row per distinct fingerprint. Equal keys are brought
    together by one shuffle and compared in sorted runs.
    """
    if max_bits > MAX_BITS + 1:
        raise ValueError("three one-wildcard segments find pairs of up to 5 differing bits")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held_v, held_f = [], []  # the last run may go on in the next batch

        def closed(variant: np.ndarray, fp: np.ndarray) -> Iterator[pd.DataFrame]:
            starts = np.flatnonzero(np.diff(variant, prepend=-1))
            sizes = np.diff(starts, append=len(variant))
            small = np.repeat((sizes > 1) & (sizes <= SMALL_BUCKET), sizes)
            found = list(_small_links(variant[small], fp[small], max_bits))
            for start, size in zip(starts[sizes > SMALL_BUCKET], sizes[sizes > SMALL_BUCKET]):
                found += _large_links(fp[start : start + size], max_bits)
            if found:
                a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
                yield pd.DataFrame({"a": a, "b": b}).drop_duplicates()

        for batch in batches:
            variant, fp = batch["variant"].to_numpy(), batch["fp"].to_numpy().view(np.uint64)
            if not len(variant):
                continue
            cut = int(np.searchsorted(variant, variant[-1]))
            if cut or held_v and held_v[-1][-1] != variant[0]:
                yield from closed(np.concatenate([*held_v, variant[:cut]]), np.concatenate([*held_f, fp[:cut]]))
                held_v, held_f = [], []
            held_v.append(variant[cut:])
            held_f.append(fp[cut:])
        if held_v:
            yield from closed(np.concatenate(held_v), np.concatenate(held_f))

    return variants(prints).repartition("variant").sortWithinPartitions("variant").mapInPandas(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 4, max_bits: int = MAX_BITS
) -> DataFrame:
    """Per document: ``key``, fingerprint (16 hex digits) and component_id.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; component_id is the smallest key that links lead to.
    Copies share one fingerprint and enter the search once. Documents without
    words have fingerprint zero, which is linked like any other.
    """
    folder = new_run_folder(docs.sparkSession, "simhash")
    printed = materialize(fingerprints(docs, key, text, shingle_words), folder, "fingerprints")
    distinct = materialize(printed.groupBy("fp").agg(F.min(key).alias("_first")), folder, "distinct")
    roots = connected_components(links(distinct.select("fp"), max_bits)).withColumnRenamed("node", "fp")
    rooted = distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("root", "fp"))
    first = rooted.groupBy("root").agg(F.min("_first").alias("component_id"))
    classes = materialize(rooted.select("fp", "root").join(first, "root").select("fp", "component_id"), folder, "classes")
    return printed.join(classes, "fp").select(
        key, F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
