"""Token counts of whole texts by a two-tier table of pre-token lengths.

Most of a corpus is made of few distinct pieces. One pass finds them: each
task counts its pieces within bounded memory and reports its heaviest ones,
which are added up over all tasks. Their token counts travel to every worker
as one compact table (a text blob and one array of lengths, at most
``table_size`` entries). All other pieces are encoded where they occur and
kept in the worker's cache. Pieces are never shuffled by key, and which of
them are in the table affects speed alone, never a count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.frequent import commonest
from shiftbook.llm.pieces import PieceCache, Splitter, library_ids, pre_tokens_of, special_ids
from shiftbook.session import materialize, new_run_folder


class LengthEncoder:
    """Number of tokens of whole texts; the frequent table answers first, the cache next, the library last."""

    def __init__(self, tokenizer: str, frequent: tuple[str, bytes]):
        ids = library_ids(tokenizer)
        pre_tokens = PieceCache(lambda pre_token: len(ids(pre_token)), limit=400_000)
        compute = lambda piece: sum(map(pre_tokens.__getitem__, pre_tokens_of(piece)))
        self.splitter = Splitter(compute, dict.fromkeys(special_ids(tokenizer), 1))
        blob, lengths = frequent
        if blob:
            self.splitter.spaced.update(zip(blob.split(" "), np.frombuffer(lengths, np.uint16).tolist()))

    def __call__(self, text: str) -> int:
        return sum(self.splitter.values(text))


@lru_cache(maxsize=1)
def length_encoder(tokenizer: str, frequent: tuple[str, bytes]) -> LengthEncoder:
    """One encoder per worker process, kept between tasks."""
    return LengthEncoder(tokenizer, frequent)


def frequent_pieces(docs: DataFrame, tokenizer: str, text: str = "text", table_size: int = 50_000) -> tuple[str, bytes]:
    """The corpus's most frequent space-led pieces and their token counts, as a text blob and packed lengths.

    Every task counts all its texts, halving its counter when it outgrows
    eight times ``table_size``, and reports at most ``table_size`` pieces.
    """

    def heavy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for t in batch["t"]:
                if t:
                    counts.update(t.split(" ")[1:])
                    if len(counts) > 8 * table_size:
                        counts = Counter(dict(counts.most_common(4 * table_size)))
        # A piece seen once in a task is not frequent in it; short pieces keep the table compact.
        top = [(p, n) for p, n in counts.most_common(table_size) if n > 1 and 0 < len(p) <= 40]
        yield pd.DataFrame(top, columns=["piece", "n"]).astype({"piece": object, "n": "int64"})

    reported = docs.select(F.col(text).alias("t")).mapInPandas(heavy, "piece string, n long")
    counts = reported.groupBy("piece").agg(F.sum("n").alias("n"))
    top = commonest(materialize(counts, new_run_folder(docs.sparkSession, "pieces"), "counts"), "n", table_size)
    encoder = LengthEncoder(tokenizer, ("", b""))
    pieces = [r["piece"] for r in top]
    return " ".join(pieces), np.array([encoder.splitter.spaced[p] for p in pieces], np.uint16).tobytes()


def count_tokens(
    docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", limit: int = 512, table_size: int = 50_000
) -> DataFrame:
    """Per document: ``key``, n_bytes (UTF-8), n_tokens and over_limit (more tokens than ``limit``).

    Null and empty texts count zero of both.
    """
    frequent = frequent_pieces(docs, tokenizer, text, table_size)

    @F.pandas_udf("long")
    def lengths(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = length_encoder(tokenizer, frequent)
        for batch in texts:
            yield pd.Series([count(t or "") for t in batch], dtype="int64")

    counted = docs.select(
        F.col(key),
        F.coalesce(F.octet_length(F.col(text)), F.lit(0)).cast("long").alias("n_bytes"),
        lengths(F.col(text)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
