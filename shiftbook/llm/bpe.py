"""Exact byte-level BPE encoding by backtracking, and decoding by an offset table.

The encoder walks a piece from left to right and always tries the longest
vocabulary token that starts at the current byte (all matches come from one
Aho-Corasick pass). A token is accepted only if it may follow the one before
it: two neighbours are compatible when merging bytes in rank order would
never join across their border. If no token fits, the encoder steps back one
token and tries a shorter one. Positions known to lead nowhere are marked, so
each is visited once and the work is linear in the length of the piece, with
the same result as applying the merges one by one.
"""

from __future__ import annotations

import hashlib
import json
from array import array
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.pieces import PieceCache, Splitter, byte_letters, pre_tokens_of, special_ids


class Vocabulary:
    """Tokens as bytes, how each was merged, and the derived tables of the encoder and decoder."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        letters = byte_letters()
        as_bytes = lambda token: bytes(letters[c] for c in token)
        ids = {as_bytes(token): i for token, i in spec["model"]["vocab"].items()}
        self.special = special_ids(tokenizer)
        self._offsets(ids)
        # Rank of a merge: its place in the list. A token's rank is that of the merge that makes it.
        self.merged: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.rank: dict[int, int] = {i: -1 for token, i in ids.items() if len(token) == 1}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = (ids[as_bytes(t)] for t in (merge.split(" ") if isinstance(merge, str) else merge))
            made = ids[self.token(left) + self.token(right)]
            self.merged[left, right] = rank
            if made not in self.rank:
                self.rank[made], self.halves[made] = rank, (left, right)
        self.matches = ahocorasick.Automaton()
        for token, i in ids.items():
            if i in self.rank:
                self.matches.add_word(token.decode("latin-1"), (i, len(token)))
        self.matches.make_automaton()
        self.ids = {t: i for t, i in ids.items() if i in self.rank}
        self.shorter: dict[int, int] = {}
        self.length_of = self.lengths.tolist()
        self.may_follow = lru_cache(maxsize=200_000)(self._may_follow)
        # Whole pieces are kept by the splitter, so only pre-tokens that many pieces share are worth keeping again.
        self.pre_tokens = PieceCache(self._encode_bytes, limit=20_000)

    def _offsets(self, ids: dict[bytes, int]) -> None:
        """All tokens' bytes in one array, and where each id's bytes start and end in it."""
        by_id = {i: token for token, i in ids.items()} | {i: s.encode() for s, i in self.special.items()}
        tokens = [by_id.get(i, b"") for i in range(max(by_id, default=-1) + 1)]
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.blob = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def token(self, i: int) -> bytes:
        return self.blob[self.starts[i] : self.starts[i] + self.lengths[i]].tobytes()

    def _may_follow(self, left: int, right: int) -> bool:
        """Whether merging in rank order leaves a border between the two tokens.

        Undo the merges of both tokens from the latest to the first. A pair
        that touches the border would be joined if its merge ranks before the
        merges that hide it on either side.
        """
        left_until = right_until = len(self.merged)
        while True:
            across = self.merged.get((left, right))
            # Equal ranks occur for the same pair; then the left one is merged first.
            if across is not None and across < left_until and across <= right_until:
                return False
            left_rank, right_rank = self.rank[left], self.rank[right]
            if left_rank < 0 and right_rank < 0:
                return True
            if left_rank >= right_rank:
                left_until, left = left_rank, self.halves[left][1]
            else:
                right_until, right = right_rank, self.halves[right][0]

    def next_shorter(self, i: int) -> int:
        """The longest token that is a true prefix of token ``i``, or -1."""
        found = self.shorter.get(i)
        if found is None:
            token, found = self.token(i), -1
            for n in range(len(token) - 1, 0, -1):
                if token[:n] in self.ids:
                    found = self.ids[token[:n]]
                    break
            self.shorter[i] = found
        return found

    def encode_pre_token(self, data: bytes) -> list[int]:
        """Token ids of one pre-token's bytes."""
        whole = self.ids.get(data)
        if whole is not None:
            return [whole]
        n = len(data)
        longest = [0] * n
        for end, (i, length) in self.matches.iter(data.decode("latin-1")):
            longest[end + 1 - length] = i
        lengths, may_follow = self.length_of, self.may_follow
        open_at = bytearray(b"\x01") * (n + 1)
        out: list[int] = []
        at, token = 0, longest[0]
        while True:
            end = at + lengths[token]
            if open_at[end] and (not out or may_follow(out[-1], token)):
                out.append(token)
                if end == n:
                    return out
                at, token = end, longest[end]
                continue
            token = self.next_shorter(token)
            while token < 0:  # nothing fits here: give back the token before and shorten it
                open_at[at] = 0
                token = out.pop()
                at -= lengths[token]
                token = self.next_shorter(token)

    def encode_piece(self, piece: str) -> bytes:
        """Ids of a piece of text, as 32-bit unsigned integers."""
        return b"".join(map(self.pre_tokens.__getitem__, pre_tokens_of(piece)))

    def _encode_bytes(self, pre_token: str) -> bytes:
        return array("I", self.encode_pre_token(pre_token.encode("utf-8"))).tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids: one gather from the byte array; broken UTF-8 becomes U+FFFD."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        total = int(ends[-1]) if len(ends) else 0
        source = np.repeat(self.starts[ids] - (ends - lengths), lengths) + np.arange(total)
        return self.blob[source].tobytes().decode("utf-8", errors="replace")


class Encoder:
    """Encodes and decodes whole texts, with a cache of pieces."""

    def __init__(self, tokenizer: str):
        self.vocabulary = Vocabulary(tokenizer)
        special = {s: array("I", [i]).tobytes() for s, i in self.vocabulary.special.items()}
        self.splitter = Splitter(self.vocabulary.encode_piece, special)

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(self.splitter.values(text)), dtype=np.uint32)

    def decode(self, ids: np.ndarray) -> str:
        return self.vocabulary.decode(ids)


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoder:
    """One encoder per worker process, kept between tasks."""
    return Encoder(tokenizer)


def encode(docs: DataFrame, tokenizer: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every row, then n_tokens, token_ids and exact.

    token_ids are the BPE ids of the whole text (null reads as empty), exact
    says whether decoding them gives the text back. Ids leave the task in
    frames of a few hundred rows, so long batches of texts need little memory.
    """
    rows = docs.select(*keep, F.coalesce(F.col(text), F.lit("")).alias("_text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 250):
                some = batch.iloc[at : at + 250]
                ids = [bpe.encode(t) for t in some["_text"]]
                yield some[keep].assign(
                    n_tokens=[len(i) for i in ids],
                    token_ids=[i.astype("int32") for i in ids],
                    exact=[bpe.decode(i) == t for i, t in zip(ids, some["_text"])],
                )

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])
    return rows.mapInPandas(run, f"{kept}, n_tokens long, token_ids array<int>, exact boolean")


def decode(tokens: DataFrame, tokenizer: str, ids: str = "token_ids", text: str = "decoded") -> DataFrame:
    """Add ``text``: the text of each row's token ids (null reads as none)."""

    @F.pandas_udf("string")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bpe = encoder(tokenizer)
        for batch in batches:
            yield pd.Series([bpe.decode(np.asarray(i if i is not None else [], dtype="int64")) for i in batch], dtype=object)

    return tokens.withColumn(text, run(F.col(ids)))


def round_trip_digests(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each whole text, decode its ids, and return one row of digests per document.

    Columns: ``key``, n_tokens, ids_sha256 (of the decimal ids joined by
    commas) and decoded_sha256 (of the decoded text in UTF-8). Null and empty
    texts have no tokens. Rows stay where they are: nothing is shuffled, and
    neither ids nor texts leave the task.
    """

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = encoder(tokenizer)
        decimal = [str(i) for i in range(len(bpe.vocabulary.lengths))]
        for batch in texts:
            rows = []
            for t in batch:
                ids = bpe.encode(t or "")
                joined = ",".join(map(decimal.__getitem__, ids.tolist()))
                decoded = bpe.decode(ids)
                rows.append(
                    (
                        len(ids),
                        hashlib.sha256(joined.encode()).hexdigest(),
                        hashlib.sha256(decoded.encode("utf-8")).hexdigest(),
                    )
                )
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select(F.col(key), digests(F.col(text)).alias("_d")).select(key, "_d.*")
