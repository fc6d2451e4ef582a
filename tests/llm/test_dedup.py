import random
import re

from carelake.llm.dedup import near_duplicates


def by_hand(texts):
    """All pairs of shingle sets."""
    sets = {}
    for key, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {key: key for key in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if label[a] != label[b]:
                label[a] = label[b] = min(label[a], label[b])
                changed = True
    return {key: (len(sets[key]), label[key]) for key in sets}


def test_equals_comparing_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    texts, key = {}, 0
    for size in (8, 40, 120, 400):
        for copies in (1, 3, 30):
            base = [word() for _ in range(size)]
            for _ in range(copies):
                edited = [word() if rng.random() < rng.choice([0, 0.01, 0.03, 0.06]) else w for w in base]
                texts[key := key + 1] = " ".join(edited + [word() for _ in range(rng.choice([0, 0, size // 8]))])
    passage = " ".join(word() for _ in range(60))
    for _ in range(30):
        texts[key := key + 1] = f"{passage}\n{' '.join(word() for _ in range(50))}"
    odd = [None, None, "", " \n", "one", "One", "one two", "ONE\ttwo ", "É é", "é é", "x " * 30_000, "x " * 20_000]
    for text in odd:
        texts[key := key + 1] = text
    docs = spark.createDataFrame([(k, t, 0, "n") for k, t in texts.items()], "doc_id long, text string, id int, component string")
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    expected = by_hand(texts)
    assert {k: (r.n_shingles, r.component_id) for k, r in rows.items()} == expected
    assert all(r.kept == (k == r.component_id) for k, r in rows.items())


def test_repeated_rows_null_keys_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b c d e f"), (0, "other words")], "doc_id long, text string")
    rows = near_duplicates(docs).collect()
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.component_id, r.kept) for r in rows) == [(-1, None, True), (0, 0, True), (1, 1, True), (1, 1, True)]
    assert near_duplicates(docs.limit(0)).count() == 0
