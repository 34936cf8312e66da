import os
import random

from pyspark.sql import functions as F

from cadence.llm import byte_level
from tests.llm.made_up import prose

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BITS = ["'", "'", " ", " ", "\n", "\t", *"strevlmda", "1", "½", "!", "é", "漢", "😀", " ", "　", "\0", "'ll", "'re", "<|endoftext|>"]


def reference():
    import tiktoken

    return tiktoken.Encoding("reference", pat_str=PATTERN, mergeable_ranks=byte_level.codec(RANKS).ranks, special_tokens={})


def check(texts, codec):
    ids, offsets, bounds = codec.encode(texts)
    encoder = reference()
    for i, text in enumerate(texts):
        part = slice(bounds[i], bounds[i + 1])
        assert ids[part].tolist() == encoder.encode_ordinary(text), repr(text)
        tokens = encoder.decode_tokens_bytes(ids[part].tolist())
        assert offsets[part].tolist() == [len(b"".join(tokens[:k])) for k in range(len(tokens))]
    assert codec.decode(ids, offsets, bounds)[0].tobytes() == "".join(texts).encode()


def test_ids_and_offsets_equal_those_of_the_library():
    rng = random.Random(5)
    check(["", *["".join(rng.choices(BITS, k=rng.randint(0, 25))) for _ in range(3000)], "", prose(400, 1)], byte_level.codec(RANKS))


def test_forgetting_pieces_changes_nothing():
    check([prose(60, seed) for seed in range(20)], byte_level.Codec(RANKS, most=100))


def test_very_long_runs():
    codec = byte_level.codec(RANKS)
    for run in ("a" * 200_000, " " * 2_000_000 + "x", "ab" * 50_000):
        ids, offsets, bounds = codec.encode([run])
        assert codec.decode(ids, offsets, bounds)[0].tobytes() == run.encode()
    check(["a" * 3000, "xyz" * 900, " " * 3000 + "x"], codec)


def test_columns_with_nulls_and_repeated_rows(documents):
    docs = documents([None, "", "it's a b", "it's a b"]).withColumn("tokens", byte_level.encode(F.col("text"), RANKS))
    docs = docs.withColumn("back", byte_level.decode(F.col("tokens.ids"), F.col("tokens.offsets"), RANKS))
    found = docs.orderBy("doc_id").collect()
    assert [len(r.tokens.ids) for r in found] == [0, 0, 4, 4]
    assert [bytes(r.back) for r in found] == [b"", b"", b"it's a b", b"it's a b"]
    assert docs.limit(0).count() == 0


def test_long_tables_are_encoded_in_small_parts(documents):
    texts = [None, "", "it's a b", *[prose(4000, seed) for seed in range(40)], None]
    rows = byte_level.encode_and_decode(documents(texts).coalesce(1), RANKS)
    sizes = rows.mapInArrow(lambda batches: (batch.select(["doc_id"]) for batch in batches), "doc_id long").count()
    found = rows.orderBy("doc_id").collect()
    assert sizes == len(found) == len(texts)
    encoder = reference()
    for row, text in zip(found, texts, strict=True):
        assert row.ids == encoder.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
    assert byte_level.encode_and_decode(documents(["a"]).limit(0), RANKS).count() == 0
