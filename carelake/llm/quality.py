"""Text quality: counts over whole texts, and a conditional random field that tells content lines from boilerplate."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.tasks import broadcast_if_small, in_batches, materialize
from carelake.llm.words import IS_SPACE, Texts, Words, chunks, mix, shingles_of, texts_of, words_of

SYMBOLS = b"#*$%&|<>"
WINDOW = 8
# What is counted in each line, and the steps into which its count for each word is cut.
COUNTED = [(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", (0.1, 0.5, 1.5)), (SYMBOLS, (0.05, 0.3, 0.9)), (b"!?", (0.1, 0.5)), (b"0123456789", (0.1, 1.0)), (b".,;:", (0.02, 0.3))]
LENGTHS = (2, 4, 8, 16, 64)  # words in a line
FEATURES = 2 + len(LENGTHS) + sum(len(steps) for _, steps in COUNTED)
FACTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


@dataclass(frozen=True)
class LineModel:
    """Weights of a linear-chain conditional random field with the states boilerplate (0) and content (1)."""

    features: tuple[float, ...]  # for content; boilerplate has none
    moves: tuple[float, float, float, float]  # from 0 to 0, 0 to 1, 1 to 0, 1 to 1


@dataclass
class Lines:
    """Lines with a word: their text, features, words, and whether an earlier line of the text is equal."""

    text: np.ndarray
    features: np.ndarray
    words: np.ndarray
    repeated: np.ndarray


def count_bytes(data: np.ndarray, which: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(which)] = True
    upto = np.concatenate(([0], np.cumsum(table[data])))
    return upto[ends] - upto[starts]


def lines_of(texts: Texts, words: Words) -> Lines:
    breaks = np.flatnonzero(texts.data == 10)
    text = np.concatenate((np.arange(len(texts)), np.searchsorted(texts.bounds, breaks, "right") - 1))
    starts = np.concatenate((texts.bounds[:-1], breaks + 1))
    order = np.lexsort((starts, text))
    text, starts = text[order], starts[order]
    ends = np.where(np.append(text[1:] != text[:-1], True), texts.bounds[text + 1], np.append(starts[1:], 0) - 1)
    count = np.searchsorted(words.starts, ends) - np.searchsorted(words.starts, starts)
    text, starts, ends, count = (a[count > 0] for a in (text, starts, ends, count))
    seen, data, repeated = set(), texts.data.tobytes(), np.zeros(len(text), bool)
    for i, line in enumerate(zip(text.tolist(), map(data.__getitem__, map(slice, starts.tolist(), ends.tolist())), strict=True)):
        repeated[i] = line in seen
        seen.add(line)
    columns = [np.ones(len(text)), repeated, *(count >= n for n in LENGTHS)]
    for which, steps in COUNTED:
        share = count_bytes(texts.data, which, starts, ends) / count
        columns += [share >= step for step in steps]
    return Lines(text, np.column_stack(columns).astype(float), count, repeated)


def repeated_words(words: Words) -> np.ndarray:
    """By text: words inside any run of ``WINDOW`` words that the text holds twice or more."""
    counts = np.diff(words.bounds)
    runs, own = shingles_of(words, WINDOW)
    text = np.repeat(np.arange(len(counts)), np.diff(own))
    at = np.arange(len(runs)) - own[text] + words.bounds[text]
    _, same, times = np.unique(mix(runs + mix(text.astype(np.uint64))), return_inverse=True, return_counts=True)
    begin = at[times[same] > 1]
    change = np.zeros(len(words.hashes) + 1, np.int64)
    change[begin] += 1
    np.subtract.at(change, begin + WINDOW, 1)
    inside = np.concatenate(([0], np.cumsum(np.cumsum(change[:-1]) > 0)))
    return inside[words.bounds[1:]] - inside[words.bounds[:-1]]


def best_labels(scores: np.ndarray, text: np.ndarray, model: LineModel) -> np.ndarray:
    """The likeliest sequence of labels for the lines of each text (Viterbi)."""
    stay0, to1, to0, stay1 = model.moves
    texts, steps, lead = text.tolist(), [], 0.0
    # lead: how much better the best sequence that ends here in content is than the best one in boilerplate
    for i, score in enumerate(scores.tolist()):
        if i and texts[i] == texts[i - 1]:
            before0, before1 = lead + to0 > stay0, lead + stay1 >= to1
            lead = max(to1, lead + stay1) - max(stay0, lead + to0) + score
        else:
            before0, before1, lead = False, True, score
        steps.append((before0, before1, lead >= 0))
    out, state = np.zeros(len(texts), bool), False
    for i in range(len(texts) - 1, -1, -1):
        if i + 1 == len(texts) or texts[i + 1] != texts[i]:
            state = steps[i][2]
        out[i] = state
        state = steps[i][int(state)]
    return out


def fit_lines(features: np.ndarray, labels: np.ndarray, length: int = 32, rounds: int = 400, ridge: float = 1e-3) -> LineModel:
    """Maximize the likelihood of labelled lines, cut into runs of ``length``, by gradient steps."""
    rows = max(len(labels) // length, 1)
    x = np.resize(features, (rows * length, features.shape[1])).reshape(rows, length, -1)
    y = np.resize(labels, rows * length).reshape(rows, length).astype(int)
    states = np.eye(2)[y]
    seen = np.einsum("rli,rlj->ij", states[:, :-1], states[:, 1:])
    w, moves, speed = np.zeros(x.shape[2]), np.zeros((2, 2)), [0.0, 0.0]
    for _ in range(rounds):
        scores = np.exp(np.stack([np.zeros((rows, length)), np.clip(x @ w, -30, 30)], axis=2))
        step = np.exp(moves)
        ahead, back = np.empty_like(scores), np.ones_like(scores)
        ahead[:, 0] = scores[:, 0] / scores[:, 0].sum(1, keepdims=True)
        for i in range(1, length):
            ahead[:, i] = (ahead[:, i - 1] @ step) * scores[:, i]
            ahead[:, i] /= ahead[:, i].sum(1, keepdims=True)
        for i in range(length - 2, -1, -1):
            back[:, i] = (back[:, i + 1] * scores[:, i + 1]) @ step.T
            back[:, i] /= back[:, i].sum(1, keepdims=True)
        likely = ahead * back
        likely /= likely.sum(2, keepdims=True)
        pairs = ahead[:, :-1, :, None] * step * (scores * back)[:, 1:, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        slopes = np.einsum("rl,rlf->f", y - likely[:, :, 1], x) / y.size - ridge * w, (seen - pairs.sum((0, 1))) / y.size - ridge * moves
        speed = [0.9 * v + slope for v, slope in zip(speed, slopes, strict=True)]
        w, moves = w + 0.3 * speed[0], moves + 0.3 * speed[1]
    return LineModel(tuple(w.tolist()), tuple(moves.ravel().tolist()))


def learn_lines(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", most_rows: int = 5_000) -> LineModel:
    """Learn from at most ``most_rows`` labelled texts, chosen by a hash of their keys.

    All lines of a text have its label. The texts follow each other in one sequence, so changes of the label occur in it. Rows
    with a null key, text or label are left out. Without labels every line counts as content.
    """
    chosen = materialize(labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).dropna().orderBy(F.xxhash64("id"), "id").limit(most_rows))
    labelled = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).dropna().join(broadcast_if_small(chosen), "id").select("id", "text", "label")

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, end, part in chunks(texts_of(batch.column(1))):
            lines = lines_of(part, words_of(part, lower=False))
            bounds = np.searchsorted(lines.text, np.arange(end - first + 1)) * FEATURES
            values = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(lines.features.ravel().astype(np.int8)))
            yield pa.RecordBatch.from_arrays([batch.column(0)[first:end], batch.column(2)[first:end], values], ["id", "label", "features"])

    rows = in_batches(labelled, work, "id long, label int, features array<byte>").orderBy(F.xxhash64("id"), "id").limit(2 * most_rows).toPandas()
    lines = [np.asarray(f, float).reshape(-1, FEATURES) for f in rows["features"]]
    if not sum(map(len, lines)):
        return LineModel((1.0, *[0.0] * (FEATURES - 1)), (0.0,) * 4)
    return fit_lines(np.concatenate(lines), np.repeat(rows["label"].to_numpy(), [len(part) for part in lines]))


def judge_quality(docs: DataFrame, model: LineModel, key: str = "doc_id", text: str = "text", least_content: float = 0.5) -> DataFrame:
    """Counts, line labels and verdict for each whole text.

    Returns key, n_words, word_chars (code points in words), n_symbols, n_dup_lines (equal to an earlier line), n_repeat_words
    (in runs of eight words found twice or more), content (for each line with a word, whether it is content), base_failed (under 20
    words, or over 30% of them repeated) and kept: the text passed that, and at least ``least_content`` of its words are in content
    lines. Null and empty texts have no words and fail. Repeated rows are judged each. Other columns are not read.
    """
    rows = docs.select(F.col(key), F.col(text))

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, end, part in chunks(texts_of(batch.column(1))):
            words = words_of(part, lower=False)
            lines = lines_of(part, words)
            content = best_labels(lines.features @ np.array(model.features), lines.text, model)
            size, n = end - first, np.diff(words.bounds)
            begun = np.concatenate(([0], np.cumsum(((part.data & 0xC0) != 0x80) & ~IS_SPACE[part.data])))[part.bounds]
            repeated, inside = repeated_words(words), np.bincount(lines.text, lines.words * content, size)
            failed = (n < 20) | (100 * repeated > 30 * n)
            labels = pa.ListArray.from_arrays(pa.array(np.searchsorted(lines.text, np.arange(size + 1)).astype(np.int32)), pa.array(content))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:end], pa.array(n), pa.array(np.diff(begun)), pa.array(count_bytes(part.data, SYMBOLS, part.bounds[:-1], part.bounds[1:])),
                 pa.array(np.bincount(lines.text, lines.repeated, size).astype(np.int64)), pa.array(repeated), labels, pa.array(failed),
                 pa.array(~failed & (inside >= least_content * n))],
                [key, *(fact.split()[0] for fact in FACTS.split(", ")), "content", "base_failed", "kept"])

    return in_batches(rows, work, f"`{key}` {rows.dtypes[0][1]}, {FACTS}, content array<boolean>, base_failed boolean, kept boolean")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the verdict for every document, by a model of lines learned from the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = learn_lines(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return judge_quality(docs, model).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
