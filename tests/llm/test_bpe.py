import os
import random

import tiktoken

from carelake.llm.bpe import decode, encode, parse_ranks

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_ids_equal_a_public_encoder_and_round_trip(spark):
    with open(ranks_path(), "rb") as file:
        public = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=parse_ranks(file.read()), special_tokens={})
    rng = random.Random(7)
    alphabet = "''''  \n\t stmdrevelxyA10.!é中 　😀²"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 14))) for _ in range(5000)]
    texts += ["".join(chr(rng.choice([rng.randint(0, 0xD7FF), rng.randint(0xE000, 0x10FFFF)])) for _ in range(20)) for _ in range(500)]
    texts += ["it's we'll 'tis", "<|endoftext|>", "", "a" * 30_000, " ".join(["word"] * 20_000), None, None]
    docs = spark.createDataFrame([(i, t, [i]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    rows = decode(encode(docs, ranks_path()), ranks_path()).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == public.encode_ordinary(text) and row.decoded == text.encode()
        assert [text.encode()[a:b] for a, b in zip([0, *row.ends], row.ends)] == [public.decode_single_token_bytes(i) for i in row.ids]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(docs, ranks_path()), ranks_path()).count() == 0
