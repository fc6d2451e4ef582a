import random
import zlib

import pytest

from carelake.llm.shards import assign_shards


@pytest.mark.parametrize("shards", [1, 7, 300])
def test_equals_cutting_the_sorted_list(spark, shards):
    rng = random.Random(shards)
    # Made-up rows: repeated ids and rows, a null id and text, an empty text and a long one.
    docs = [(i // 2 if i % 9 == 0 else i, "é" * rng.randrange(60)) for i in range(200)] + [(7, "same"), (7, "same"), (None, None), (300, ""), (301, None), (302, "long " * 900)]
    got = assign_shards(spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, size int").repartition(5), shards).collect()
    rows = sorted(((i is not None, i), zlib.crc32((t or "").encode()), len((t or "").encode()) + 16) for i, t in docs)
    total, before, want, taken = sum(r[2] for r in rows), 0, [], {}
    for (_, i), crc, size in rows:
        shard = min(int((before + size / 2) / total * shards), shards - 1)
        want.append((i, size, crc, shard, taken.get(shard, 0)))
        taken[shard] = taken.get(shard, 0) + 1
        before += size
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)


def test_an_empty_table_has_no_shards(spark):
    assert assign_shards(spark.createDataFrame([], "doc_id long, text string")).count() == 0
