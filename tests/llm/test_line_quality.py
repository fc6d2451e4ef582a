import random
import re
from itertools import product

import numpy as np

from carelake.llm.quality import FEATURES, LineModel, best_labels, judge_quality, learn_lines


def by_hand(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside)


def test_counts_equal_plain_ones(spark):
    rng = random.Random(1)
    line = lambda: " ".join(rng.choice(["a", "é", "bc#", "<d>", "x y", "z|"]) for _ in range(rng.randrange(12)))
    texts = [None, "", "\n\n", " ", "one", "a\n\na\n a", *("\n".join(line() for _ in range(rng.randrange(1, 9))) for _ in range(60)), "w " * 3000]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    rows = judge_quality(docs, LineModel((1.0, *[0.0] * (FEATURES - 1)), (0.0,) * 4)).collect()
    assert {r.doc_id: tuple(r[1:6]) for r in rows} == {i: by_hand(t) for i, t in enumerate(texts)}
    assert all(r.kept != r.base_failed for r in rows)  # each line counts as content
    assert judge_quality(docs.limit(0), LineModel((1.0, *[0.0] * (FEATURES - 1)), (0.0,) * 4)).count() == 0


def test_best_labels_equal_trying_all():
    rng = np.random.default_rng(2)
    for _ in range(50):
        scores, moves = rng.normal(size=7), rng.normal(size=4)
        text = np.array([0, 0, 0, 0, 1, 3, 3])
        total = lambda labels: sum(s * y for s, y in zip(scores, labels)) + sum(
            moves[2 * labels[i - 1] + labels[i]] for i in range(1, 7) if text[i] == text[i - 1])
        assert tuple(best_labels(scores, text, LineModel((), tuple(moves))).astype(int)) == max(product((0, 1), repeat=7), key=total)


def test_learns_lines_and_works_without_labels(spark):
    rng = random.Random(4)
    prose = lambda: "\n".join(" ".join(rng.choice(["river", "stone", "walks", "over"]) + str(rng.random())[2:5] for _ in range(12)) + "." for _ in range(6))
    junk = lambda: re.sub(r"\b(\w)", r"## \1", prose()).upper()
    texts = [prose() if i % 2 else junk() for i in range(80)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([*((i, i % 2) for i in range(40)), (None, 1), (3, None)], "doc_id long, quality int")
    rows = judge_quality(docs, learn_lines(docs, labels)).where("doc_id >= 40").collect()
    assert all(r.kept == bool(r.doc_id % 2) for r in rows)
    assert all(r.kept for r in judge_quality(docs, learn_lines(docs, labels.limit(0))).collect())
