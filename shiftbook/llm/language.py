"""Language of texts by Bayesian fusion of what the text, its markup and its address say.

The text's evidence is a likelihood of character n-grams under each language,
learnt from labelled texts; one more candidate, ``und``, spreads its chances
evenly and wins on texts in no language known. The other evidence is learnt
from the rows themselves. Each row counts for the language its text speaks
for; grouped counts then say how often rows of that language declare a given
markup language, or have a given address suffix, and how common a language is
on a host. Rare hosts lean on their domain, and rare domains on all rows.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.frequent import sample_by_group
from shiftbook.llm.pieces import PieceCache
from shiftbook.session import materialize, new_run_folder

UNKNOWN = "und"
BUCKETS = 1 << 15
GRAMS = (1, 2, 3)
# N-grams of a word overlap, so their evidence is counted for a part only.
WEIGHT = 0.3
# Rows' worth of belief that a host borrows from its domain, and a domain from all rows.
BORROWED = 10.0


def grams(word: str) -> np.ndarray:
    marked = f" {word} "
    return np.array([zlib.crc32(marked[i : i + n].encode("utf-8")) % BUCKETS for n in GRAMS for i in range(len(marked) - n + 1)])


def words_of(text: str | None) -> list[str]:
    return text.lower().split() if text else []


class TextModel:
    """Log-chances of hashed n-grams under each language, and under ``und``."""

    def __init__(self, languages: list[str], logs: np.ndarray):
        self.languages, self.logs = languages, logs

    def scorer(self):
        """A function of text to its log-likelihood under each language, with a cache of words."""
        size = len(self.languages)
        # The more languages, the fewer words, so the cache stays as large.
        known = PieceCache(lambda w: tuple((WEIGHT * self.logs[grams(w)].sum(0)).tolist()), limit=min(60_000, 600_000 // size))

        def score(text: str | None) -> np.ndarray:
            found = [known[w] for w in words_of(text)]
            return np.array(found).sum(0) if found else np.zeros(size)

        return score


def train_text_model(
    texts: DataFrame, language: str = "lang", text: str = "text", per_language: int = 400, max_chars: int = 30_000
) -> TextModel:
    """Learn every labelled language from at most ``per_language`` of its texts, of up to ``max_chars`` characters, fixed by a hash.

    The n-grams of a language are counted in one task, which reads its sample
    only. The model holds 256 KB a language.
    """
    labelled = texts.filter(F.col(language).isNotNull() & F.length(text).between(1, max_chars)).select(
        F.lower(F.col(language)).alias("l"), F.col(text).alias("t")
    )

    def count(group: pd.DataFrame) -> pd.DataFrame:
        words = Counter(w for t in group["t"] for w in words_of(t))
        found = [grams(w) for w in words]
        times = np.repeat(list(words.values()), [len(g) for g in found])
        counts = np.bincount(np.concatenate(found), times, BUCKETS) if found else np.zeros(BUCKETS)
        return pd.DataFrame({"l": group["l"].iloc[:1], "rows": group["rows"].iloc[:1], "counts": [counts.astype("int32").tobytes()]})

    sample = sample_by_group(labelled, "l", "t", per_language)
    learnt = sample.groupBy("l").applyInPandas(count, "l string, rows long, counts binary").collect()
    learnt.sort(key=lambda r: (-r["rows"], r["l"]))
    counts = np.ones((BUCKETS, len(learnt) + 1))
    for i, row in enumerate(learnt):
        counts[:, i] = np.frombuffer(row["counts"], dtype="int32") + 0.5
    return TextModel([*(r["l"] for r in learnt), UNKNOWN], np.log(counts / counts.sum(0)))


def per_language(languages: pd.Series, times: pd.Series, size: int) -> np.ndarray:
    """A row of ``size`` counts for each pair of lists: numbers of languages, and how often each was found."""
    counts = np.zeros((len(languages), size))
    there = np.flatnonzero(languages.notna())
    if len(there):
        rows = np.repeat(there, [len(languages.iloc[i]) for i in there])
        counts[rows, np.concatenate(languages.iloc[there].tolist())] = np.concatenate(times.iloc[there].tolist())
    return counts


def detect(
    rows: DataFrame,
    model: TextModel,
    keep: list[str],
    text: Column,
    declared: Column,
    suffix: Column,
    host: Column,
    domain: Column,
) -> DataFrame:
    """The columns ``keep`` of every row, with language, confidence and text_language.

    ``text``, ``declared`` (markup language), ``suffix``, ``host`` and
    ``domain`` are columns or expressions on ``rows``; a null says nothing.
    Rows without text are judged by the rest; with no evidence the language
    common to all rows wins, at the confidence of its share.
    """
    folder, names = new_run_folder(rows.sparkSession, "language"), model.languages

    @F.pandas_udf("array<double>")
    def likelihood(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = model.scorer()
        for batch in texts:
            yield pd.Series([score(t) for t in batch], dtype=object)

    best = lambda scores: F.array_position(scores, F.array_max(scores)).cast("int") - 1
    evidence = F.struct(declared.alias("declared"), suffix.alias("suffix"), host.alias("host"), domain.alias("domain"))
    judged = rows.select(F.struct(*keep).alias("row"), evidence.alias("e"), likelihood(text).alias("text_logs"))
    judged = materialize(judged.withColumn("text_best", best(F.col("text_logs"))), folder, "judged")

    spoken = judged.filter(F.exists("text_logs", lambda x: x != 0))
    total = np.zeros(len(names))
    for row in spoken.groupBy("text_best").count().collect():
        total[row["text_best"]] = row["count"]
    everywhere = (total + 1) / (total.sum() + len(names))

    signs = ("declared", "suffix", "host", "domain")
    fused = judged
    for name in signs:
        counted = spoken.filter(F.col(f"e.{name}").isNotNull()).groupBy(F.col(f"e.{name}").alias(f"k_{name}"), "text_best").count()
        pairs = counted.groupBy(f"k_{name}").agg(F.collect_list(F.struct("text_best", "count")).alias("n"))
        pairs = pairs.select(f"k_{name}", F.col("n.text_best").alias(f"l_{name}"), F.col("n.count").alias(f"n_{name}"))
        fused = fused.join(pairs, F.col(f"e.{name}") == F.col(f"k_{name}"), "left")

    def fuse_some(logs: pd.Series, *lists: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        declared, suffix, host, domain = (per_language(*lists[i : i + 2], len(names)) for i in range(0, 8, 2))
        size = lambda counts: counts.sum(1, keepdims=True)
        on_domain = (domain + BORROWED * everywhere) / (size(domain) + BORROWED)
        on_host = (host + BORROWED * on_domain) / (size(host) + BORROWED)
        scores = np.stack(logs.tolist()) + np.log(on_host)
        for held in (declared, suffix):  # chance of the sign under the language, up to what all languages share
            scores += np.log((held + everywhere) / ((size(held) + 1) * everywhere))
        return scores.argmax(1), 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)

    def fuse(logs: pd.Series, *lists: pd.Series) -> pd.DataFrame:
        step = 1 + 1_000_000 // len(names)
        parts = [fuse_some(*(x.iloc[at : at + step] for x in (logs, *lists))) for at in range(0, len(logs), step)]
        best, confidence = (np.concatenate(side) for side in zip(*parts)) if parts else ([], [])
        return pd.DataFrame({"best": np.array(best, dtype="int32"), "confidence": np.array(confidence, dtype="float64")})

    @F.pandas_udf("best int, confidence double")
    def fusion(
        logs: pd.Series, l1: pd.Series, n1: pd.Series, l2: pd.Series, n2: pd.Series, l3: pd.Series, n3: pd.Series, l4: pd.Series, n4: pd.Series
    ) -> pd.DataFrame:
        return fuse(logs, l1, n1, l2, n2, l3, n3, l4, n4)

    fused = fused.withColumn("fused", fusion("text_logs", *(f"{side}_{name}" for name in signs for side in "ln")))
    words = F.lit(names)
    return fused.select(
        "row.*",
        words[F.col("fused.best")].alias("language"),
        F.col("fused.confidence").alias("confidence"),
        F.when(F.exists("text_logs", lambda x: x != 0), words[F.col("text_best")]).alias("text_language"),
    )


def visible_text(html: Column) -> Column:
    """Text of a page without scripts, styles, comments and tags."""
    return F.regexp_replace(html, r"(?is)<(script|style|title)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;", " ")


def page_evidence(url: Column, html: Column) -> dict[str, Column]:
    """The evidence of web pages: text, declared language, address suffix, host and domain."""
    blank_to_null = lambda c: F.when(c != "", c)
    host = F.lower(F.regexp_extract(url, r"^[a-zA-Z][\w+.-]*://(?:[^/@?#]*@)?([^/:?#]+)", 1))
    # Country or language folders that open a path say what a country's top domain says.
    place = F.lower(F.regexp_extract(url, r"^[^:]+://[^/?#]+/([a-zA-Z]{2})(?:[/?#-]|$)", 1))
    return {
        "text": visible_text(html),
        "declared": blank_to_null(F.lower(F.regexp_extract(html, r"(?i)<html[^>]*?\slang\s*=\s*[\"']?([a-zA-Z]{2,3})", 1))),
        "suffix": blank_to_null(F.concat_ws("/", F.regexp_extract(host, r"([^.]+)$", 1), blank_to_null(place))),
        "host": blank_to_null(host),
        "domain": blank_to_null(F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1)),
    }
