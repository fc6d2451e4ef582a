"""Ranked search for many queries at once, as products of dense matrices.

A query is a column of zeros and ones over its terms, a document a row with the weight of each term in it. Both are cut
into tiles that hold only the terms of some queries, so BLAS multiplies small dense blocks. All weights are whole
numbers, and a tile is never so wide that a sum could reach 2**53, so sums in float64 are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.tasks import materialize
from carelake.llm.words import Texts, chunks, texts_of, words_of
from carelake.session import ship_package

# Terms are runs of ASCII letters and digits and of all other characters outside ASCII.
BETWEEN_TERMS = np.ones(256, bool)
BETWEEN_TERMS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False
GREATEST_IMPACT = 1_000_000
EXACT = 1 << 53


def term_counts(texts: Texts, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All terms of each text, and for those in the sorted vocabulary: text, place in the vocabulary, occurrences."""
    words = words_of(texts, between=BETWEEN_TERMS)
    if not len(vocabulary) or not len(words.hashes):
        return np.diff(words.bounds), *np.zeros((3, 0), np.int64)
    at = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
    found = np.flatnonzero(vocabulary[at] == words.hashes)
    text = np.searchsorted(words.bounds, found, "right") - 1
    pairs, counts = np.unique(text * len(vocabulary) + at[found], return_counts=True)
    return np.diff(words.bounds), pairs // len(vocabulary), pairs % len(vocabulary), counts


class Queries:
    """Queries cut into tiles of at most ``most`` together, each with the terms that its queries hold."""

    def __init__(self, texts: list[str], most: int = 256):
        words = words_of(texts_of(pa.array(texts, pa.string())), between=BETWEEN_TERMS)
        own = [np.unique(words.hashes[a:b]) for a, b in zip(words.bounds, words.bounds[1:], strict=False)]
        self.vocabulary = np.unique(words.hashes)
        self.tiles = []
        for first in range(0, len(own), most):
            terms = np.searchsorted(self.vocabulary, np.unique(np.concatenate(own[first:first + most])))
            matrix = np.zeros((len(terms), len(own[first:first + most])))
            for i, hashes in enumerate(own[first:first + most]):
                matrix[np.searchsorted(terms, np.searchsorted(self.vocabulary, hashes)), i] = 1
            self.tiles.append((first, terms, matrix))


class Best:
    """The ``k`` best documents of each query so far, of equal scores those with the least keys."""

    def __init__(self, queries: int, k: int):
        self.k, self.floor = k, np.ones(queries, np.int64)  # a score below its query's floor cannot enter
        self.kept, self.new = None, []
        self.waiting = 0

    def add(self, first: int, scores: np.ndarray, keys: pa.Array) -> None:
        """Scores of documents (rows) for the queries from ``first`` on (columns)."""
        row, query = np.nonzero(scores >= self.floor[first:first + scores.shape[1]])
        if len(row):
            self.new.append(pa.table({"query": query + first, "score": scores[row, query], "key": keys.take(pa.array(row))}))
            self.waiting += len(row)
        if self.waiting > 200_000:
            self.settle()

    def settle(self) -> pa.Table | None:
        if self.new:
            table = pa.concat_tables([*([self.kept] if self.kept else []), *self.new]).combine_chunks()
            table = table.take(pc.sort_indices(table, [("query", "ascending"), ("score", "descending"), ("key", "ascending")], null_placement="at_start"))
            query = table["query"].to_numpy()
            nth = np.arange(len(query)) - np.searchsorted(query, query)
            last = nth == self.k - 1
            self.floor[query[last]] = table["score"].to_numpy()[last]
            self.kept, self.new, self.waiting = table.filter(pa.array(nth < self.k)), [], 0
        return self.kept


def _statistics(docs: DataFrame, shared: Broadcast) -> dict[int, int]:
    """Documents that hold each term of the vocabulary, by its place; -1: documents with terms, -2: all their terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = shared.value.vocabulary
        holding, filled, total = np.zeros(len(vocabulary), np.int64), 0, 0
        for batch in batches:
            for _, _, texts in chunks(texts_of(batch.column(0))):
                lengths, _, term, _ = term_counts(texts, vocabulary)
                holding += np.bincount(term, minlength=len(vocabulary))
                filled, total = filled + int((lengths > 0).sum()), total + int(lengths.sum())
        which = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *which]), pa.array([filled, total, *holding[which]])], ["term", "n"])

    counted = docs.select("_text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    return {r.term: r.n for r in counted.collect()}  # no more rows than the queries have terms


def _search(docs: DataFrame, texts: list[str], k: int) -> DataFrame:
    """The best documents for each text of one block: query (place in the block), rank, _key, score."""
    context = docs.sparkSession.sparkContext
    queries = Queries(texts)
    shared = context.broadcast(queries)
    counts = _statistics(docs, shared)
    filled, total = counts.get(-1, 0), max(counts.get(-2, 0), 1)
    weights = np.array([math.floor(1000 * math.log((2 * filled + 2) / (2 * counts.get(i, 0) + 1))) for i in range(len(queries.vocabulary))], np.int64)
    shared_weights = context.broadcast(weights)
    width = min(4096, EXACT // (GREATEST_IMPACT * max(int(weights.max(initial=1)), 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, weights = shared.value, shared_weights.value
        place = np.zeros(len(weights), np.int64)
        best = Best(len(texts), k)
        for batch in batches:
            for first, _, part in chunks(texts_of(batch.column(1))):
                lengths, text, term, times = term_counts(part, queries.vocabulary)
                length = 50 + 50 * lengths * filled // total
                value = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[text]))
                for start in range(0, len(lengths), 512):
                    a, b = np.searchsorted(text, [start, start + 512])
                    keys = batch.column(0)[first + start:first + min(start + 512, len(lengths))]
                    for query, terms, matrix in queries.tiles:
                        scores = np.zeros((len(keys), matrix.shape[1]), np.int64)
                        for low in range(0, len(terms), width):
                            own = terms[low:low + width]
                            place[:] = -1
                            place[own] = np.arange(len(own))
                            column = place[term[a:b]]
                            inside = column >= 0
                            tile = np.zeros((len(keys), len(own)))
                            tile[text[a:b][inside] - start, column[inside]] = value[a:b][inside]
                            scores += (tile @ matrix[low:low + width]).astype(np.int64)
                        best.add(query, scores, keys)
        kept = best.settle()
        if kept:
            yield from kept.cast(pa.schema([("query", pa.int64()), ("score", pa.int64()), ("key", kept["key"].type)])).to_batches()

    ship_package(docs.sparkSession)
    found = docs.mapInArrow(run, f"query long, score long, key {docs.dtypes[0][1]}").withColumn("part", F.spark_partition_id() % 64)
    for by in (["query", "part"], ["query"]):  # so that no task gets the best of all partitions at once
        order = Window.partitionBy(*by).orderBy(F.desc("score"), "key")
        found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("query", "rank", F.col("key").alias("_key"), "score")


def blocks(queries: DataFrame, size: int) -> Iterator[list[tuple]]:
    """Rows (key, text) in lists of about ``size`` characters; only one list is on the driver at a time."""
    block, chars = [], 0
    for row in queries.toLocalIterator():
        block.append(tuple(row))
        chars += len(row[1])
        if chars >= size:
            yield block
            block, chars = [], 0
    if block:
        yield block


def search(docs: DataFrame, queries: DataFrame, k: int = 50, key: str = "doc_id", text: str = "text", query_key: str = "item_id", query_text: str = "text",
           block: int = 4_000_000) -> DataFrame:
    """The ``k`` documents that score highest for each query, with a score above 0: query_key, rank (from 1), key, score.

    A term that ``df`` of all ``N`` documents hold weighs ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``; documents without any
    term don't count. A document of ``n`` terms, where the mean is ``L / N``, has the length ``m = 50 + 50nN div L``. It scores
    ``w * (10**9 * tf div (1000tf + 20m))`` for each term of the query, which it holds ``tf`` times. Equal scores are ranked by key.

    Queries are taken in blocks of about ``block`` characters, each broadcast and stored on its own; for each, all documents
    are read twice: for the statistics, then for the scores. A task keeps the ``k`` best of its documents. Terms are compared by
    64-bit hashes. Null texts and those without terms match nothing. Repeated documents are ranked each, in any order;
    repeated queries count once, and different texts under one query_key are ranked each. Other columns are not read.
    """
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    wanted = queries.select(F.col(query_key).alias("_query"), F.col(query_text).alias("_text")).where(F.col("_text").isNotNull()).distinct()
    kind = wanted.dtypes[0][1]
    spark = docs.sparkSession
    found = spark.createDataFrame([], f"`{query_key}` {kind}, rank int, `{key}` {rows.dtypes[0][1]}, score long")
    for own in blocks(wanted, block):
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(own)], f"query long, _query {kind}")
        best = _search(rows, [text for _, text in own], k).join(F.broadcast(names), "query")  # bounded by the block
        found = found.unionByName(materialize(best.select(F.col("_query").alias(query_key), "rank", F.col("_key").alias(key), "score")))
    return found


def best_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item of the benchmark the 50 documents closest to it, to see what a model may have learned it from."""
    return search(spark.read.parquet(f"{data_dir}/documents.parquet"), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
