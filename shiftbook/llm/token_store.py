"""A store of token ids with random access: directly addressable codes in segments.

An id is cut into chunks of ``CHUNK_BITS`` bits, lowest first. Level 0 holds
the first chunk of every id; an id that needs more has its next chunk in the
next level, and a bitmap per level says which ids go on. Where an id's chunk
lies in the next level is the number of set bits before it (its rank), read
from a directory of counts every ``RANK_BLOCK`` bits plus one short popcount.
So any token is found in a few steps, without decoding a block, and frequent
ids (small in rank-ordered vocabularies) take one chunk.

``write_tokens`` stores documents in ascending key order as segments of a
bounded number of ids. A segment is one self-contained binary image, kept as
a row of a Parquet table together with its documents' keys and ends, so
Spark's writer commits it once, whatever tasks are lost or repeated, and a
reader fetches only the segments it needs.
"""

from __future__ import annotations

import struct
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftbook.llm.pieces import PieceCache, Splitter, library_ids, pre_tokens_of, special_ids

CHUNK_BITS = 8
RANK_BLOCK = 512
MAGIC = b"DACS"
SEGMENT = (
    "part int, segment int, first_key long, last_key long, "
    "keys array<long>, ends array<long>, n_ids long, data binary"
)


def pack(ids: np.ndarray) -> bytes:
    """The binary image of a sequence of non-negative ids below 2**32.

    Layout, little-endian: magic, number of ids, number of levels, the sizes
    of all levels, then for each level its chunks (one byte each), its
    continuation bitmap and its rank directory (32-bit counts).
    """
    levels, rest = [], np.asarray(ids, dtype=np.uint32)
    while True:
        more = rest >> CHUNK_BITS > 0
        levels.append(((rest & 0xFF).astype(np.uint8), more))
        if not more.any():
            break
        rest = rest[more] >> CHUNK_BITS
    head = MAGIC + struct.pack(f"<QI{len(levels)}Q", len(ids), len(levels), *(len(c) for c, _ in levels))
    parts = [head]
    for chunks, more in levels:
        ones = np.add.reduceat(more, np.arange(0, len(more), RANK_BLOCK), dtype=np.uint32) if len(more) else []
        ranks = np.concatenate([[0], np.cumsum(ones)]).astype("<u4")
        parts += [chunks.tobytes(), np.packbits(more, bitorder="little").tobytes(), ranks.tobytes()]
    return b"".join(parts)


class Segment:
    """Reads a packed image: single ids, ranges, or all of it."""

    def __init__(self, data: bytes):
        if data[:4] != MAGIC:
            raise ValueError("not a token segment")
        self.size, n_levels = struct.unpack_from("<QI", data, 4)
        sizes = struct.unpack_from(f"<{n_levels}Q", data, 16)
        at, self.levels = 16 + 8 * n_levels, []
        for n in sizes:
            chunks = np.frombuffer(data, np.uint8, n, at)
            at += n
            bits = np.frombuffer(data, np.uint8, -(-n // 8), at)
            at += len(bits)
            ranks = np.frombuffer(data, "<u4", -(-n // RANK_BLOCK) + 1, at)
            at += ranks.nbytes
            self.levels.append((chunks, bits, ranks))

    def _rank(self, level: int, i: int) -> int:
        """Set bits of the level's bitmap before position ``i``."""
        _, bits, ranks = self.levels[level]
        block = i // RANK_BLOCK
        inside = np.unpackbits(bits[block * RANK_BLOCK // 8 : i // 8 + 1], bitorder="little")
        return int(ranks[block]) + int(inside[: i - block * RANK_BLOCK].sum())

    def __getitem__(self, i: int) -> int:
        """The id at position ``i``: one chunk and one rank per level."""
        if not 0 <= i < self.size:
            raise IndexError(i)
        value, level = 0, 0
        while True:
            chunks, bits, _ = self.levels[level]
            value |= int(chunks[i]) << (CHUNK_BITS * level)
            if not bits[i // 8] >> (i % 8) & 1:
                return value
            i, level = self._rank(level, i), level + 1

    def slice(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``, all levels at once."""
        out = np.zeros(end - start, dtype=np.uint32)
        going, level = np.arange(end - start), 0
        while len(going):
            chunks, bits, _ = self.levels[level]
            out[going] |= chunks[start:end].astype(np.uint32) << np.uint32(CHUNK_BITS * level)
            more = np.unpackbits(bits[start // 8 : -(-end // 8)], bitorder="little")[start % 8 :][: end - start] > 0
            going = going[more]
            if len(going):
                start = self._rank(level, start)
                end, level = start + len(going), level + 1
        return out


class LibraryEncoder:
    """Whole texts to ids by the tokenizers library, asked once per distinct pre-token while it is cached."""

    def __init__(self, tokenizer: str):
        ids = library_ids(tokenizer)
        encode = lambda pre_token: array("I", ids(pre_token)).tobytes()
        pre_tokens = PieceCache(encode, limit=400_000)
        special = {s: np.uint32(i).tobytes() for s, i in special_ids(tokenizer).items()}
        compute = lambda piece: b"".join(map(pre_tokens.__getitem__, pre_tokens_of(piece)))
        self.splitter = Splitter(compute, special, limit=500_000)

    def __call__(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(self.splitter.values(text)), dtype=np.uint32)


@lru_cache(maxsize=1)
def library_encoder(tokenizer: str) -> LibraryEncoder:
    """One encoder per worker process, kept between tasks."""
    return LibraryEncoder(tokenizer)


def write_tokens(
    docs: DataFrame,
    tokenizer: str,
    path: str,
    end_id: int,
    key: str = "doc_id",
    text: str = "text",
    partitions: int | None = None,
    segment_ids: int = 2_000_000,
) -> None:
    """Tokenize every whole text, append ``end_id``, and write the ids to ``path`` in ascending key order.

    Texts are range-partitioned by key and sorted, so the parts and the
    segments in them are in order. Null texts are empty; rows with a null key
    come first (key 0 stands in for it only in the index columns). A segment
    closes once it holds ``segment_ids`` ids; a longer document has a segment
    of its own.
    """

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode, part, number = library_encoder(tokenizer), TaskContext.get().partitionId(), 0
        last = np.array([end_id], dtype=np.uint32)
        keys, ends, held, total = [], [], [], 0

        def close() -> pd.DataFrame:
            known = [k for k in keys if k is not None] or [0]
            row = (part, number, known[0], known[-1], keys, ends, total, pack(np.concatenate(held)))
            return pd.DataFrame([row], columns=["part", "segment", "first_key", "last_key", "keys", "ends", "n_ids", "data"])

        for batch in batches:
            for k, t in zip(batch["k"].astype(object), batch["t"]):
                ids = encode(t or "")
                held += [ids, last]
                total += len(ids) + 1
                keys.append(None if pd.isna(k) else int(k))
                ends.append(total)
                if total >= segment_ids:
                    yield close()
                    keys, ends, held, total, number = [], [], [], 0, number + 1
        if keys:
            yield close()

    rows = docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"))
    ranged = rows.repartitionByRange(partitions, "k") if partitions else rows.repartitionByRange("k")
    ranged.sortWithinPartitions("k").mapInPandas(segments, SEGMENT).write.mode("error").parquet(path)


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """The store's segments with ``start``: the number of ids in all segments before.

    Sums run inside each part, then over the parts, whose number is that of
    the writing tasks; no window holds more than one row per segment of a part.
    """
    stored = spark.read.parquet(path)
    in_part = Window.partitionBy("part").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    over_parts = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = stored.select("part", "segment", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("_n"))
    parts = parts.select("part", F.coalesce(F.sum("_n").over(over_parts), F.lit(0)).alias("_before"))
    starts = sizes.withColumn("_in", F.coalesce(F.sum("n_ids").over(in_part), F.lit(0))).join(parts, "part")
    starts = starts.select("part", "segment", (F.col("_in") + F.col("_before")).alias("start"))
    return stored.join(starts, ["part", "segment"])


def read_documents(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """One row per stored document: key, start, n_tokens and the CRC-32 of its ids as 32-bit little-endian."""

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = Segment(row.data).slice(0, row.n_ids).astype("<u4")
                ends = np.asarray(row.ends, dtype=np.int64)
                begins = np.concatenate([[0], ends[:-1]]).astype(np.int64)
                yield pd.DataFrame(
                    {
                        key: pd.array([None if pd.isna(k) else int(k) for k in row.keys], dtype="Int64"),
                        "start": row.start + begins,
                        "n_tokens": ends - begins,
                        "ids_crc32": [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(begins, ends)],
                    }
                )

    segments = read_segments(spark, path).select("keys", "ends", "n_ids", "data", "start")
    return segments.mapInPandas(documents, f"{key} long, start long, n_tokens long, ids_crc32 long")
