import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from carelake.llm.packing import Windows, pack


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, vocabulary, size):
    """Every document's pieces join to the library's ids, and sequences have no gaps and need no padding."""
    encoder = Tokenizer.from_file(vocabulary)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    for doc, own in pieces.items():
        wanted = Counter(tuple([*encoder.encode(t or "", add_special_tokens=False).ids, 2]) for t in texts[doc])
        if len(texts[doc]) == 1:
            own.sort(key=lambda r: r.start)
            assert [r.start for r in own] == list(np.cumsum([0, *(r.length for r in own)])[:-1])
            assert {tuple(i for r in own for i in r.ids): 1} == wanted and {r.doc_tokens for r in own} == {sum(r.length for r in own)}
        else:
            assert sum(r.length for r in own) == sum(len(ids) * n for ids, n in wanted.items())
    assert set(pieces) == set(texts)
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == size or end < size and end & (end - 1) == 0


def test_every_token_is_packed_once(spark, vocabulary):
    texts = {1: ["Hello, WORLD's end"], 2: [None], 3: [""], 4: [" \t\n"], 5: ["word " * 700], 6: ["a b ́é ΑΣ ΣΑ <|endoftext|>x 'RE"], 7: ["same", "same"],
             8: ["x" * 3000], None: ["no id"], 9: ["\x00\x85\x1c one"],
             10: ["it's.a I'M,e.g.'s x.,;'re 'tis won't.'ll <|ENDOFTEXT|> <|endoftext|>. <|start.oftext|> é.e\u0301.x a.\u0301b İstanbul. ﬁn."]} | {n: ["some words " * (n % 37)] for n in range(100, 400)}
    rows = [(doc, text, "other") for doc, own in texts.items() for text in own]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    for size in (64, 1000):
        check(pack(docs.repartition(3), vocabulary, size).collect(), texts, vocabulary, size)
    assert pack(docs.limit(0), vocabulary).count() == 0


def test_given_documents(spark, sf001, vocabulary):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r.doc_id: [r.text] for r in docs.collect()}
    check(pack(docs, vocabulary).collect(), texts, vocabulary, 4096)


def test_level_keeps_the_sum_of_squares_least():
    rng = np.random.default_rng(1)
    windows = Windows(40)
    for number in range(500):
        length = int(rng.integers(1, 40))
        count = windows.count.copy()

        def squares(level, length=length, count=count):
            after = count.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 40
            return int((after ** 2).sum())

        allowed = [0, *(h for h in range(1, 41 - length) if count[h])]
        assert squares(windows.level_for(length)) == min(map(squares, allowed))
        list(windows.add(number, np.zeros(length, np.int32)))
