import math
import re
from collections import Counter

from carelake.llm.search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_definition(docs, items, k):
    """Every document scored for every item, one term at a time."""
    counted = [(doc, Counter(terms(text))) for doc, text in docs]
    filled = sum(bool(c) for _, c in counted)
    total = sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in set(items):
        scores = []
        for doc, own in counted:
            m = 100 - 50 + 50 * sum(own.values()) * filled // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * filled + 2) / (2 * holding[t] + 1))) * (1000000000 * own[t] // (1000 * own[t] + 20 * m)) for t in set(terms(text)) if own[t])
            if score:
                scores.append((-score, doc is not None, doc or 0, doc))
        scores.sort(key=lambda s: s[:3])
        out += [(item, rank, s[3], -s[0]) for rank, s in enumerate(scores[:k], 1)]
    return sorted(out, key=repr)


def test_ranks_as_defined(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    items = spark.read.parquet(f"{sf001}/benchmark.parquet")
    found = search(docs.repartition(5), items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    wanted = by_definition([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in items.collect()], 50)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == wanted and len(wanted) > 1000


def test_ties_odd_rows_and_blocks(spark):
    docs = [(i, "tie break") for i in range(30, 0, -1)] + [(31, None), (32, ""), (33, ",.;"), (None, "tie"), (34, "ÉÀ x1Y2 " * 3), (35, "x1y2 éà tie " * 500), (36, "new new new")]
    items = [(1, "Tie"), (2, "x1y2-TIE"), (2, "ÉÀ"), (3, None), (4, "!"), (5, "absent"), (1, "Tie"), (None, "new")]
    frame = spark.createDataFrame([(d, t, "x") for d, t in docs], "doc_id long, text string, score string").repartition(4)
    wanted = by_definition(docs, [(i, t) for i, t in items if t is not None], 7)
    for block in (1, 1000):
        found = search(frame, spark.createDataFrame(items, "item_id long, text string"), k=7, block=block).collect()
        assert sorted((tuple(r) for r in found), key=repr) == wanted
    texts = search(frame.selectExpr("concat('d', doc_id) id", "text"), spark.createDataFrame([("q", "tie")], "q string, text string"), k=3, key="id", query_key="q").collect()
    assert sorted((r["rank"], r.id) for r in texts) == [(1, "d35"), (2, None), (3, "d1")]
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert search(nothing, spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert search(frame, nothing.withColumnRenamed("doc_id", "item_id")).count() == 0
