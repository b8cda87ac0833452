"""Documents whose sets of word shingles overlap: an exact Jaccard join through token combinations.

A document is the set of its shingles, each a 64-bit hash; the order of the
hashes is the global token order. Two linked sets differ in few tokens, so the
first tokens of both, their prefixes, have some in common:

* A token that few prefixes hold (a *rare* one) is indexed by itself.
* Prefixes are longer than one common token needs. So two linked sets without
  a common rare token have several frequent ones in common, and only sets with
  many frequent tokens go on. They are indexed by combinations of three tokens
  that follow each other in the order. A differing token breaks at most three
  of these, so a longer prefix has an unbroken one. Sharing a common passage
  is rarely enough for that.

Every candidate pair is verified on the whole sets. Most candidates are dropped
before by a few bits kept of each set, so whole sets travel for likely pairs
only. Keys that very many sets
share (groups of near copies) don't emit all their pairs: everything is
compared with a few members first. What is still apart then meets the rest of
its group in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftbook.llm.components import connected_components
from shiftbook.session import materialize, new_run_folder

SHINGLE_WORDS = 5
# Jaccard similarity of linked sets, in percent.
LEAST_PERCENT = 80
# A token or combination in at most so many prefixes is rare: all its pairs are candidates.
RARE = 12
# Members of a larger group that all others are compared with first.
PIVOTS = 6
# Sets below the first size have too few combinations; up to the second, single tokens find their partners.
SMALL_SET, SMALL_PARTNER = 8, 10
CACHED_WORDS = 400_000
# Sets of a large group that are compared at a time, and tokens that are looked at together.
BLOCK_SETS, TOKEN_SLAB = 400, 4_096
# 64-bit words of a set's parity bits.
PARITY_WORDS = 8
# Bits by which texts that aren't wanted are recognised before they are shuffled (2 MB), in parts of Spark's bitmaps.
WANTED_BITS, PART_BITS = 1 << 24, 1 << 15

_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i, 2**64) for i in range(1, SHINGLE_WORDS + 1)], dtype=np.uint64)


class WordHashes(dict):
    """64-bit hashes of words, worked out once each."""

    def __missing__(self, word: bytes) -> int:
        self[word] = found = xxhash.xxh64_intdigest(word)
        return found


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all of them."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """The set of the text's shingles as sorted 64-bit hashes; fewer words are one shingle, none give no set."""
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return np.empty(0, np.uint64)
    row = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(SHINGLE_WORDS, len(row))
    total = np.full(len(row) - size + 1, size, np.uint64)
    for i in range(size):
        total += row[i : i + len(total)] * _FACTORS[i]
    return np.unique(mixed(total))


def parity_bits(tokens: np.ndarray) -> np.ndarray:
    """For each value of the tokens' last bits, whether an odd number of tokens has it.

    A token that only one of two sets holds changes one bit, so the sets
    differ in at least as many tokens as their parities do in bits.
    """
    last = (tokens.view(np.uint64) % np.uint64(64 * PARITY_WORDS)).astype(np.int64)
    return np.packbits(np.bincount(last, minlength=64 * PARITY_WORDS) & 1).view(np.int64)


def allowed_missing(n: int) -> int:
    """How many tokens of a set of ``n`` a linked set may lack."""
    return n - -(-LEAST_PERCENT * n // 100)


def spare(n: int) -> int:
    """Tokens by which the prefix of a set of ``n`` exceeds those that may be missing."""
    return 1 + allowed_missing(n) // 4


def _sets(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Per document: key, hash of its text, set size, a digest of the set, and its prefix."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            if len(hashes) > CACHED_WORDS:
                hashes.clear()
            rows = []
            for key_, text_hash, text_ in batch.itertuples(index=False):
                own = shingles(text_, hashes)
                n = len(own)
                first, second = own.sum(), mixed(own ^ np.uint64(0x5851F42D4C957F2D)).sum()
                prefix = own[: allowed_missing(n) + spare(n)] if n else own
                rows.append((key_, text_hash, n, first.astype(np.int64), second.astype(np.int64), prefix.view(np.int64)))
            out = pd.DataFrame(rows, columns=["key", "text_hash", "n", "d1", "d2", "prefix"])
            yield out.assign(key=out["key"].astype(batch["key"].dtype))

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    return rows.mapInPandas(run, f"key {kind}, text_hash long, n long, d1 long, d2 long, prefix array<long>")


def _may_be_in(wanted: DataFrame, text_hash: Column) -> Column:
    """Whether a text hash can be one of ``wanted``: true for all of them and, by chance, for some others."""
    bit = F.pmod("text_hash", F.lit(WANTED_BITS))
    parts = wanted.groupBy(F.floor(bit / PART_BITS).alias("part")).agg(F.bitmap_construct_agg(bit % PART_BITS).alias("bits"))
    seen = np.zeros((WANTED_BITS // PART_BITS, PART_BITS // 8), np.uint8)
    for row in parts.collect():
        seen[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    seen = seen.reshape(-1)

    @F.pandas_udf("boolean")
    def run(hashes: pd.Series) -> pd.Series:
        at = hashes.to_numpy() % WANTED_BITS
        return pd.Series((seen[at >> 3] >> (at & 7)) & 1 == 1)

    return run(text_hash)


def _whole_sets(docs: DataFrame, wanted: DataFrame, text: str) -> DataFrame:
    """(id, n, parity, tokens): the whole sets of ``wanted`` (id, text_hash), made again from their texts."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for batch in batches:
            if len(hashes) > CACHED_WORDS:
                hashes.clear()
            sets = [shingles(t, hashes).view(np.int64) for t in batch["text"]]
            parity = [parity_bits(s) for s in sets]
            yield pd.DataFrame({"id": batch["id"], "n": [len(s) for s in sets], "parity": parity, "tokens": sets})

    texts = docs.select(F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    texts = texts.filter(_may_be_in(wanted, F.col("text_hash"))).join(wanted, "text_hash")
    one_each = texts.groupBy("id").agg(F.first("text").alias("text"))
    return one_each.mapInPandas(run, "id long, n long, parity array<long>, tokens array<long>")


def combinations(tokens: np.ndarray) -> np.ndarray:
    """Hashes of enough runs of three tokens for an unbroken one; single tokens for small sets and their partners."""
    own, n = tokens.view(np.uint64), len(tokens)
    own = np.sort(own)
    found = [own[: allowed_missing(n) + 1]] if n <= SMALL_PARTNER else []
    if n >= SMALL_SET:
        count = 3 * (100 - LEAST_PERCENT) * n // 100 + 1
        three = own[:-2] * _FACTORS[0] + own[1:-1] * _FACTORS[1] + own[2:] * _FACTORS[2]
        found.append(mixed(three[:count]))
    return np.concatenate(found)


def _combined(sets: DataFrame) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "prefix": [combinations(t).view(np.int64) for t in batch["tokens"]]})

    return sets.select("id", "tokens").mapInPandas(run, "id long, prefix array<long>")


def _meetings(index: DataFrame) -> DataFrame:
    """(token, id, held): tokens of the prefixes that several sets hold, with how many do."""
    rows = index.select("id", F.explode("prefix").alias("token"))
    return rows.withColumn("held", F.count(F.lit(1)).over(Window.partitionBy("token"))).filter("held > 1")


def _pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs (a, b), a < b, of the ids under an equal token, once for each such token."""
    both = left.select("token", F.col("id").alias("x")).join(right.select("token", F.col("id").alias("y")), "token")
    return both.filter("x < y").select(F.col("x").alias("a"), F.col("y").alias("b"))


def _spare(n: Column) -> Column:
    """``spare`` of a column."""
    return 1 + F.floor((n - F.ceil(LEAST_PERCENT * n / 100)) / 4)


def _rare_pairs(met: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs with a common rare token whose prefixes can have enough in common.

    Of the prefix that ends first, all but the tokens that may be missing are
    in the other one. Common rare tokens are counted, and no more frequent
    ones can be common than the set with fewer of them holds.
    """
    rare = F.col("held") <= RARE
    counted = _pairs(met.filter(rare), met.filter(rare)).groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    frequent = met.filter(~rare).groupBy("id").agg(F.count(F.lit(1)).alias("frequent"))
    known = classes.select("id", "n").join(frequent, "id", "left").na.fill(0, ["frequent"])
    for side in "ab":
        counted = counted.join(known.withColumnsRenamed({c: f"{c}_{side}" for c in ("n", "frequent")}).withColumnRenamed("id", side), side)
    enough = F.col("common") + F.least("frequent_a", "frequent_b") >= F.least(_spare(F.col("n_a")), _spare(F.col("n_b")))
    return counted.filter(enough & _sizes_fit("n_a", "n_b")).select("a", "b")


def _likely(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) less those whose sizes or parities show that their sets differ in too many tokens."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col("parity").alias(f"p_{side}")), side)
    words = [F.bit_count(F.get("p_a", F.lit(i)).bitwiseXOR(F.get("p_b", F.lit(i)))) for i in range(PARITY_WORDS)]
    few = (100 + LEAST_PERCENT) * sum(words) <= (100 - LEAST_PERCENT) * (F.col("n_a") + F.col("n_b"))
    return pairs.filter(few & _sizes_fit("n_a", "n_b")).select("a", "b")


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose whole sets are as similar as asked."""
    a = sets.select(F.col("id").alias("a"), F.col("n").alias("n_a"), F.col("tokens").alias("t_a"))
    b = sets.select(F.col("id").alias("b"), F.col("n").alias("n_b"), F.col("tokens").alias("t_b"))
    like = pairs.join(a, "a").join(b, "b")
    common = F.size(F.array_intersect("t_a", "t_b"))
    return like.filter(100 * common >= LEAST_PERCENT * (F.col("n_a") + F.col("n_b") - common)).select("a", "b")


def _sizes_fit(a: str, b: str) -> Column:
    return 100 * F.least(a, b) >= LEAST_PERCENT * F.greatest(a, b)


def _common(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """How many tokens every set of ``a`` has in common with every set of ``b``."""
    rows_a, rows_b = np.concatenate(a), np.concatenate(b)
    shared = np.intersect1d(rows_a, rows_b)
    total = np.zeros((len(a), len(b)), np.float32)
    if not len(shared):
        return total

    def places(rows: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(shared, rows), len(shared) - 1)
        held = shared[at] == rows
        return np.repeat(np.arange(len(sets)), [len(s) for s in sets])[held], at[held]

    (set_a, token_a), (set_b, token_b) = places(rows_a, a), places(rows_b, b)
    for first in range(0, len(shared), TOKEN_SLAB):
        sides = []
        for set_, token, count in ((set_a, token_a, len(a)), (set_b, token_b, len(b))):
            part = (token >= first) & (token < first + TOKEN_SLAB)
            side = np.zeros((count, TOKEN_SLAB), np.float32)
            side[set_[part], token[part] - first] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total


def _links_in_groups(groups: DataFrame, roots: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Links (a, b) between sets that share a frequent key (``groups``: id, group) and are still apart.

    In each group the sets outside its largest component meet all sets of the
    group, block by block, so no task holds a group and no pair becomes a row.
    The members are written to ``folder`` first, so Spark knows how few they are.
    """
    rooted = groups.join(roots.withColumnRenamed("node", "id"), "id", "left").withColumn("root", F.coalesce("root", "id"))
    sizes = rooted.groupBy("group", "root").agg(F.count(F.lit(1)).alias("size"))
    main = sizes.groupBy("group").agg(F.max_by("root", F.struct("size", "root")).alias("main"), F.sum("size").alias("all"), F.max("size").alias("most"))
    main = main.filter(F.col("all") > F.col("most"))
    members = materialize(rooted.join(main, "group"), folder, "members").join(sets, "id")
    blocks = {"_a": F.ceil((F.col("all") - F.col("most")) / BLOCK_SETS), "_b": F.ceil(F.col("all") / BLOCK_SETS)}
    own = {side: F.pmod(F.xxhash64("id"), count) for side, count in blocks.items()}
    every = {side: F.explode(F.sequence(F.lit(0).cast("long"), count - 1)) for side, count in blocks.items()}
    columns = ["group", "_a", "_b", "id", "root", "n", "tokens"]
    left = members.filter(F.col("root") != F.col("main")).withColumn("_a", own["_a"]).withColumn("_b", every["_b"]).select(*columns)
    right = members.withColumn("_b", own["_b"]).withColumn("_a", every["_a"]).select(*[F.col(c).alias(c) for c in columns])
    right = right.toDF(*[f"{c}_" for c in columns]).toDF(*columns)  # columns of its own, apart from those of left

    def compare(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"a": [], "b": []}, dtype=np.int64)
        common = _common(list(a["tokens"]), list(b["tokens"])).astype(np.int64)
        both = a["n"].to_numpy()[:, None] + b["n"].to_numpy() - common
        linked = (100 * common >= LEAST_PERCENT * both) & (a["root"].to_numpy()[:, None] != b["root"].to_numpy())
        x, y = np.nonzero(linked)
        return pd.DataFrame({"a": a["root"].to_numpy()[x], "b": b["root"].to_numpy()[y]}).drop_duplicates()

    keys = ["group", "_a", "_b"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInPandas(compare, "a long, b long")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``key``, n_shingles (size of its set) and component_id.

    A-Z are lower-cased, words end at ASCII white space, and five words make a
    shingle; a text of fewer words is one shingle. Two documents are linked
    when at least 80 % of the shingles of both together are common.
    component_id is the least key that links lead to, itself included. Texts
    without words are linked with nothing. Equal sets are joined once, as one
    class, and a null key never names a component unless nothing else does.
    """
    folder = new_run_folder(docs.sparkSession, "jaccard")
    rows = materialize(_sets(docs, key, text), folder, "rows")
    same = ["n", "d1", "d2"]
    classes = rows.filter("n > 0").groupBy(*same).agg(
        F.min("key").alias("first_key"), F.min("text_hash").alias("text_hash"), F.any_value("prefix").alias("prefix")
    )
    classes = materialize(classes.withColumn("id", F.monotonically_increasing_id()), folder, "classes")

    met = materialize(_meetings(classes), folder, "tokens")
    rare = F.col("held") <= RARE
    pairs = materialize(_rare_pairs(met, classes), folder, "rare_pairs")
    # A set goes on if it holds as many frequent tokens as its smallest possible partner must share.
    needed = _spare(F.ceil(LEAST_PERCENT * F.col("n") / 100))
    crowded = met.filter(~rare).groupBy("id").agg(F.count(F.lit(1)).alias("frequent")).join(classes.select("id", "n"), "id")
    crowded = materialize(crowded.filter(F.col("frequent") >= needed).select("id"), folder, "crowded")

    wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(crowded).distinct()
    wanted = materialize(classes.select("id", "text_hash").join(wanted, "id"), folder, "wanted")
    sets = materialize(_whole_sets(docs, wanted, text), folder, "sets")

    met = materialize(_meetings(_combined(sets.join(crowded, "id", "left_semi"))), folder, "combinations")
    large = met.filter(~rare)
    place = F.row_number().over(Window.partitionBy("token").orderBy("id"))
    pivots = large.withColumn("_place", place).filter(F.col("_place") <= PIVOTS)
    close = _pairs(met.filter(rare), met.filter(rare)).unionByName(_pairs(pivots, large))
    likely = materialize(_likely(pairs.unionByName(close).distinct(), sets), folder, "likely")
    links = materialize(_linked(likely, sets), folder, "links")

    # Members of one large group all meet its first pivot, so groups are what pivots hold together.
    roots = connected_components(links)
    first = large.groupBy("token").agg(F.min("id").alias("b"))
    groups = connected_components(large.join(first, "token").select(F.col("id").alias("a"), "b").distinct())
    groups = groups.select(F.col("node").alias("id"), F.col("root").alias("group"))
    more = materialize(_links_in_groups(groups, roots, sets, folder), folder, "more_links")
    if not more.isEmpty():
        roots = connected_components(links.unionByName(more))

    named = classes.select(*same, "id", "first_key").join(roots.withColumnRenamed("node", "id"), "id", "left")
    named = named.withColumn("root", F.coalesce("root", "id"))
    least = named.groupBy("root").agg(F.min("first_key").alias("component_id"))
    named = materialize(named.join(least, "root").select(*same, "component_id"), folder, "named")
    found = rows.select("key", *same).join(named, same, "left")
    return found.select(
        F.col("key").alias(key),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("key")).alias("component_id"),
    )
