"""Encoding, counting and storing tokens, against the tokenizers library."""

import hashlib
import random
import struct
import zlib

import numpy as np

from shiftbook.llm import bpe, token_counts, token_store

# Made-up texts with odd white space, scripts, special strings and long runs.
TEXTS = [
    None, "", " ", "  ", "a", " a  b   c ", "x\n \n b", "\x1c a \x1f", "a<|endoftext|>b <|endoftext|>", "don't we'll  I'M",
    "²½ ١٢ あいう　 x", "\x85 a\xa0 b", "🎉🎉 é́", "a" * 5000, "=-" * 800, " " * 3000 + "x", "the " * 3000, "the " * 3000,
]


def documents(spark):
    return spark.createDataFrame([(i * 7 % 18, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens string")


def expected(library):
    return {i * 7 % 18: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_encoder_equals_merging_in_rank_order(tokenizer, library):
    rng, own = random.Random(3), bpe.Encoder(tokenizer)
    texts = ["".join(rng.choice("ab  \n\t'stre,.!?09é½ ßあ<|>\x1d\xa0 ") for _ in range(rng.randint(1, 40))) for _ in range(3000)]
    for text, found in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert own.encode(text).tolist() == found.ids
        assert own.decode(own.encode(text)) == library.decode(found.ids, skip_special_tokens=False)


def test_round_trip_digests(spark, tokenizer, library):
    rows = {r["doc_id"]: r for r in bpe.round_trip_digests(documents(spark), tokenizer).collect()}
    for key, ids in expected(library).items():
        decoded = library.decode(ids, skip_special_tokens=False)
        assert rows[key]["n_tokens"] == len(ids)
        assert rows[key]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[key]["decoded_sha256"] == hashlib.sha256(decoded.encode()).hexdigest()
    assert bpe.round_trip_digests(documents(spark).limit(0), tokenizer).count() == 0


def test_counts(spark, tokenizer, library):
    rows = {r["doc_id"]: r for r in token_counts.count_tokens(documents(spark), tokenizer, table_size=5).collect()}
    for i, text in enumerate(TEXTS):
        row, ids = rows[i * 7 % 18], expected(library)[i * 7 % 18]
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len((text or "").encode()), len(ids), len(ids) > 512)


def test_packed_ids_are_read_at_random(tokenizer):
    ids = np.random.default_rng(1).choice([0, 5, 255, 256, 50_256, 2**32 - 1], 5_000).astype(np.uint32)
    segment = token_store.Segment(token_store.pack(ids))
    assert all(segment[i] == ids[i] for i in range(0, 5_000, 7))
    for start, end in ((0, 5_000), (511, 513), (4_999, 5_000), (17, 17)):
        assert (segment.slice(start, end) == ids[start:end]).all()
    assert token_store.Segment(token_store.pack(ids[:0])).size == 0


def test_store_keeps_order_across_parts_and_segments(spark, tokenizer, library, tmp_path):
    path = str(tmp_path / "tokens")
    token_store.write_tokens(documents(spark), tokenizer, path, end_id=2, partitions=3, segment_ids=50)
    rows, start = {r["doc_id"]: r for r in token_store.read_documents(spark, path).collect()}, 0
    for key, ids in sorted(expected(library).items()):
        ids = [*ids, 2]
        assert (rows[key]["start"], rows[key]["n_tokens"]) == (start, len(ids))
        assert rows[key]["ids_crc32"] == zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))
        start += len(ids)


def test_rare_words_are_not_kept_twice(tokenizer):
    encoder = bpe.Encoder(tokenizer)
    encoder.encode(" ".join(str(i).translate(str.maketrans("0123456789", "qwertyuiop")) for i in range(60_000)))
    held = encoder.vocabulary.pre_tokens
    assert len(held) + len(held.old) <= 40_000
