import random

import pytest

from carelake.llm.decontaminate import find_test_items


def runs(text, size=5):
    words = (text or "").lower().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


@pytest.mark.parametrize("block", [20_000, 10])
def test_equals_comparing_all_pairs(spark, block):
    rng = random.Random(11)
    text = lambda size: " ".join("".join(rng.choice("abcdefgh") for _ in range(3)) for _ in range(size))
    items = [None, "", "two words", "Two words", "one", "four words in all", "Five words make one shingle"] + [text(rng.choice([6, 12, 25, 60, 200])) for _ in range(40)]
    docs = [None, "", " ", "two  WORDS", "x " * 20_000, "x " * 9_000 + "two words in two words", "one", "here four words in\nall and one"]
    for item in items[6:] * 3:
        words = item.split()
        for _ in range(rng.choice([0, 1, 1, 2])):
            words[rng.randrange(len(words))] = "changed"
        docs.append(f"{text(rng.choice([0, 3, 500, 2000]))} {' '.join(words)}\n{text(rng.choice([0, 5, 800]))}")
    found = find_test_items(
        spark.createDataFrame([(i, d, "n") for i, d in enumerate(docs)], "doc_id long, text string, item_id string"),
        spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), block=block).collect()
    sizes = [min(5, len((item or "").split())) for item in items]
    own = {size: [runs(d, size) for d in docs] for size in set(sizes) - {0}}
    expected = {(d, i, len(b), len(a & b)) for i, b in enumerate(map(runs, items)) if b for d, a in enumerate(own[sizes[i]]) if len(a & b) >= 0.75 * len(b)}
    assert {(5, 2), (5, 3), (7, 4), (7, 5)} <= {(d, i) for d, i, _, _ in expected}
    assert len(found) == len(expected) > 60 and {tuple(r) for r in found} == expected


def test_no_rows(spark):
    docs, items = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string"), spark.createDataFrame([(1, "a b c d e f")], "item_id long, text string")
    assert find_test_items(docs, items).count() == 1
    assert find_test_items(docs.limit(0), items).count() == 0 and find_test_items(docs, items.limit(0)).count() == 0
