"""Test items of benchmarks inside long documents, by MinHash containment search over windows of fitting size."""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from carelake.llm.tasks import in_batches, worker_table
from carelake.llm.words import Words, chunks, distinct, mix, shingles_of, texts_of, words_of

MISS = 1e-5
GREATEST = np.uint64(2**64 - 1)


class Items:
    """Test items by size: those of more than half of and up to ``size`` shingles are searched for together.

    A text is cut into blocks of half that size. An item of the class lies within three blocks in a row, so a window of
    three has a Jaccard similarity to it of at least ``containment`` / 2 / (2 - containment / 2). As many hash
    functions are used as leave a chance below ``MISS`` that none has its least value in the shared part.
    Items too short for a shingle are looked up among the word runs of their own length.
    """

    def __init__(self, texts: pa.Array, words: int, percent: int):
        self.words, self.percent = words, percent
        own_words = words_of(texts_of(texts))
        lengths = np.diff(own_words.bounds)
        values, bounds = distinct(*shingles_of(own_words, words))
        self.sets = [values[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        part = percent / 200
        self.salts = mix(np.arange(1, ceil(log(MISS) / log(1 - part / (2 - part))) + 1, dtype=np.uint64))
        self.classes: dict[int, list[int]] = {}
        for i, own in enumerate(self.sets):
            if lengths[i] >= words:
                self.classes.setdefault(1 << (len(own) - 1).bit_length(), []).append(i)
        self.short = {}
        for length in range(1, words):
            if len(members := np.flatnonzero(lengths == length)):
                runs = np.array([self.sets[i][0] for i in members])
                order = np.argsort(runs)
                self.short[length] = runs[order], members[order]
        self.wanted = {}
        for size, members in self.classes.items():
            for k, salt in enumerate(self.salts):
                least = np.array([self.hashed(self.sets[i], salt).min() for i in members])
                order = np.argsort(least)
                marks = np.zeros(1 << 16, bool)
                marks[least & np.uint64(0xFFFF)] = True
                self.wanted[size, k] = marks, least[order], np.array(members)[order]

    @staticmethod
    def hashed(values: np.ndarray, salt: np.uint64) -> np.ndarray:
        return (values ^ salt) * (salt | np.uint64(1))

    def candidates(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Pairs (text, item) that share the least value of a window for some hash function."""
        found = [np.zeros((0, 2), np.int64)]
        grids = {}
        for size in self.classes:
            step = max(size // 2, 1)
            blocks = -(-np.diff(bounds) // step)
            text = np.repeat(np.arange(len(blocks)), blocks)
            nth = np.arange(len(text)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            grids[size] = bounds[text] + nth * step, text, [np.append(text[j:] != text[:len(text) - j], [True] * min(j, len(text))) for j in (1, 2)]
        for k, salt in enumerate(self.salts):
            hashed = self.hashed(values, salt)
            for size, (starts, text, ends) in grids.items():
                if not len(starts):
                    continue
                block = np.minimum.reduceat(hashed, starts)
                least = block.copy()
                for j, over in enumerate(ends, 1):  # blocks of the next text don't count
                    later = np.append(block[j:], np.full(min(j, len(block)), GREATEST))
                    np.minimum(least, np.where(over, GREATEST, later), out=least)
                marks, known, items = self.wanted[size, k]
                hits = np.flatnonzero(marks[least & np.uint64(0xFFFF)])
                first, last = (np.searchsorted(known, least[hits], side) for side in ("left", "right"))
                counts = last - first
                which = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                found.append(np.stack([np.repeat(text[hits], counts), items[which]], axis=1))
        return np.unique(np.concatenate(found), axis=0)

    def short_within(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """The same as :meth:`within` for items too short for a shingle; each counts as one."""
        for length, (known, items) in self.short.items():
            values, bounds = shingles_of(words, length)
            first, last = (np.searchsorted(known, values, side) for side in ("left", "right"))
            hits = np.flatnonzero(last > first)
            text = np.searchsorted(bounds, hits, "right") - 1
            for where, begin, end in np.unique(np.stack([text, first[hits], last[hits]], axis=1), axis=0):
                yield from ((int(where), int(item), 1, 1) for item in items[begin:end])

    def within(self, words: Words) -> Iterator[tuple[int, int, int, int]]:
        """(text, item, shingles of the item, how many of them the text has) where that is enough."""
        yield from self.short_within(words)
        values, bounds = shingles_of(words, self.words)
        pairs = self.candidates(values, bounds)
        for text in np.unique(pairs[:, 0]):
            own = np.unique(values[bounds[text]:bounds[text + 1]])
            for item in pairs[pairs[:, 0] == text, 1]:
                wanted = self.sets[item]
                at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                shared = int((own[at] == wanted).sum())
                if 100 * shared >= self.percent * len(wanted):
                    yield int(text), int(item), len(wanted), shared


def _items(source: tuple[tuple[str, ...], int, int]) -> Items:
    texts, words, percent = source
    return Items(pa.array(texts, pa.string()), words, percent)


def find_test_items(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text",
                    words: int = 5, percent: int = 75, block: int = 20_000) -> DataFrame:
    """Find the items of which a document has at least ``percent`` of all shingles of ``words`` words.

    Returns key, item_key, item_shingles and shared_shingles for each pair. Every document is searched whole in its own
    task. The items are broadcast in blocks of at most ``block``; larger sets take more passes over
    the documents. Null texts and those without words match nothing. An item of fewer than ``words`` words matches
    documents that hold it word for word. Repeated rows are found each, repeated items once for each copy.
    """
    wanted = items.select(F.col(item_key), F.col(item_text).alias("text")).where(F.col("text").isNotNull())
    passes = max(1, ceil(wanted.count() / block * 1.2))  # hashing leaves some blocks larger than others
    kind, item_kind = docs.select(key).dtypes[0][1], wanted.dtypes[0][1]
    schema = f"`{key}` {kind}, `{item_key}` {item_kind}, item_shingles long, shared_shingles long"
    rows = docs.select(F.col(key), F.col(text))
    item_type = to_arrow_type(wanted.schema[0].dataType)
    found = None
    for nth in range(passes):
        own = wanted.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == nth).collect()
        shared = docs.sparkSession.sparkContext.broadcast(([r[0] for r in own], tuple(r[1] for r in own)))

        def work(batch: pa.RecordBatch, shared=shared) -> Iterator[pa.RecordBatch]:
            ids, texts = shared.value
            search = worker_table(_items, (texts, words, percent))
            for first, _, part in chunks(texts_of(batch.column(1))):
                hits = list(search.within(words_of(part)))
                if hits:
                    where, which, size, count = zip(*hits, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array([first + i for i in where])), pa.array([ids[i] for i in which], item_type), pa.array(size), pa.array(count)],
                        [key, item_key, "item_shingles", "shared_shingles"])

        part = in_batches(rows, work, schema)
        found = part if found is None else found.union(part)
    return found


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold test items of the benchmark, with the share of each item that they hold."""
    found = find_test_items(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return found.withColumn("containment", F.round(F.col("shared_shingles") / F.col("item_shingles"), 4))
