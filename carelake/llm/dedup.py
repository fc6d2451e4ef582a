"""Near-duplicate documents by MinHash coordinates that collide, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.components import connected_components
from carelake.llm.tasks import broadcast_if_small, in_batches, materialize
from carelake.llm.words import chunks, distinct, minima, mix, shingles_of, texts_of, words_of

COORDINATES = 32
SKETCH_BITS = 1024


@lru_cache
def least_matches(trials: int, percent: int, of: int = 100) -> int:
    """The most matches that fewer than two in a million pairs miss, if each trial matches with ``percent`` in ``of``."""
    below, matches = 0, 0
    while (below := below + comb(trials, matches) * percent**matches * (of - percent)**(trials - matches)) * 500_000 < of**trials:
        matches += 1
    return matches


def _sets(column: pa.Array, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    for first, end, texts in chunks(texts_of(column)):
        yield first, end, *distinct(*shingles_of(words_of(texts), words))


def _lists(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values.reshape(-1).view(np.int64)))


def signatures(docs: DataFrame, words: int) -> DataFrame:
    """id, n (distinct shingles), x and y (together a key of the set) and coordinates (its MinHash signature)."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, end, values, bounds in _sets(batch.column(1), words):
            sums = [np.concatenate(([np.uint64(0)], np.cumsum(mix(values + np.uint64(k)))))[bounds] for k in (1, 2)]
            counts = np.diff(bounds)
            own = np.concatenate(([0], np.cumsum(np.where(counts > 0, COORDINATES, 0))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:end], pa.array(counts), *(pa.array(np.diff(s).view(np.int64)) for s in sums),
                 _lists(minima(values, bounds, COORDINATES)[counts > 0], own)], ["id", "n", "x", "y", "coordinates"])

    return in_batches(docs, work, "id long, n long, x long, y long, coordinates array<long>")


def full_sets(docs: DataFrame, words: int) -> DataFrame:
    """id, n, shingles (the whole set) and sketch (one bit of each of many MinHash values, packed)."""

    def work(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for first, end, values, bounds in _sets(batch.column(1), words):
            bits = (minima(values, bounds, SKETCH_BITS, seed=1) >> np.uint64(17)).astype(np.uint8) & 1
            sketch = np.packbits(bits, axis=1).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[first:end], pa.array(np.diff(bounds)), _lists(values, bounds), _lists(sketch, np.arange(end - first + 1) * sketch.shape[1])],
                ["id", "n", "shingles", "sketch"])

    return in_batches(docs, work, "id long, n long, shingles array<long>, sketch array<long>")


def postings(signed: DataFrame, needed: int) -> DataFrame:
    """id, the coordinate values that others have too, and those to look for partners under, for documents that can have any.

    Two similar documents share at least ``needed`` coordinate values. With each document's values in one
    order, rarest first, they also share one among all but the last ``needed`` - 1 of those that occur
    twice. So the long lists of frequent values are skipped, and documents with fewer values
    in common with others leave the search.
    """
    values = signed.select("id", F.explode("coordinates").alias("value"))
    shared = values.groupBy("value").agg(F.count("*").alias("uses")).where("uses > 1")
    own = values.join(shared, "value").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("uses", "value"))).alias("own"))  # at most one for each coordinate
    return own.where(F.size("own") >= needed).select("id", F.transform("own", lambda use: use["value"]).alias("coordinates")).withColumn(
        "values", F.slice("coordinates", F.lit(1), F.size("coordinates") - needed + 1))


def collide(a: str, b: str, needed: int) -> Column:
    """Whether two documents have at least ``needed`` coordinate values in common."""
    return F.size(F.array_intersect(f"{a}.coordinates", f"{b}.coordinates")) >= needed


def size_class(n: Column) -> Column:
    """Sets of one class differ by less than a tenth in size."""
    return F.floor(F.log(n) / F.log(F.lit(1.1)) + 1e-9)


def can_link(a: str, b: str, percent: int) -> Column:
    """Whether two documents could be similar, given how many of their shingles others have too."""
    return F.least(f"{a}.common", f"{b}.common") * (100 + percent) >= (F.col(f"{a}.n") + F.col(f"{b}.n")) * percent


def confirm(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are similar."""
    of = lambda end: sets.select(F.col("id").alias(end), F.col("n").alias(f"n_{end}"), F.col("shingles").alias(f"set_{end}"))
    both = F.size(F.array_intersect("set_a", "set_b"))
    return pairs.join(of("a"), "a").join(of("b"), "b").where(both * (100 + percent) >= (F.col("n_a") + F.col("n_b")) * percent).select("a", "b")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, percent: int = 75) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a Jaccard similarity of ``percent`` or more.

    1. Documents with equal sets are one from here on.
    2. Each is posted under its MinHash coordinate values (see :func:`postings`).
    3. Of each list, the document that has most in common with others meets all the rest. This links groups
       of copies without forming all their pairs.
    4. Where a list still holds documents of several groups, pairs across groups follow. A document only meets those of
       a size that the shingles it shares with any other allow, so a passage that many texts hold does not bring them all together.
    5. The colliding coordinates of each pair are counted, and pairs with too few dropped; a longer sketch sifts those of step 4 again.
    Every link is confirmed on full sets; a similar pair is missed with a probability of a few in a million.

    Returns, for each row, key (long), n_shingles, component_id (the smallest key reachable over links) and kept
    (whether that is the row's own). Words are runs of other characters than ASCII white space, with A-Z
    lower-cased. Shorter texts have one shingle, all their words. Null texts and those without words link with nothing. Rows with
    equal keys count as one document; rows without a key have no component and are kept. Other columns are not read.
    """
    needed, alike = least_matches(COORDINATES, percent), least_matches(SKETCH_BITS, 100 + percent, 200)
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = materialize(signatures(docs, words))
    groups = signed.where("n > 0 AND id IS NOT NULL").groupBy("x", "y").agg(F.min("id").alias("first"))
    firsts = signed.where("n > 0").join(groups.select(F.col("first").alias("id")), "id", "left_semi")

    posted = materialize(postings(firsts, needed))
    sets = materialize(full_sets(docs.join(broadcast_if_small(posted.select("id")), "id", "left_semi"), words))
    lone = sets.select("id", F.explode("shingles").alias("shingle")).groupBy("shingle").agg(F.count("*").alias("uses"), F.min("id").alias("id")).where(
        "uses = 1").groupBy("id").agg(F.count("*").alias("lone"))
    common = F.col("n") - F.coalesce("lone", F.lit(0))
    alive = materialize(posted.join(sets.drop("shingles"), "id").join(lone, "id", "left").withColumn("common", common).where(
        F.col("common") * 100 >= F.col("n") * percent).drop("lone"))

    listed = alive.select("id", "n", "common", "coordinates", F.explode("values").alias("value"))
    centres = listed.groupBy("value").agg(F.max(F.struct(F.col("common") / F.col("n"), "id", "n", "common", "coordinates")).alias("c"), F.count("*").alias("uses")).where(
        "uses > 1").select("value", "c.id", "c.n", "c.common", "c.coordinates")
    spokes = listed.alias("l").join(centres.alias("c"), "value").where((F.col("l.id") != F.col("c.id")) & can_link("l", "c", percent) & collide("l", "c", needed)).select(
        F.least("l.id", "c.id").alias("a"), F.greatest("l.id", "c.id").alias("b")).distinct()
    links = materialize(confirm(spokes, sets, percent))
    found = connected_components(links)

    grouped = alive.join(found.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    grouped = materialize(grouped.withColumn("value", F.explode("values")))
    mixed = grouped.groupBy("value").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("value")
    rest = grouped.join(mixed, "value", "left_semi")
    differing = sum((F.bit_count(F.col("l.sketch")[k].bitwiseXOR(F.col("r.sketch")[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))
    greatest = F.least("n", F.col("common") * (100 + percent) / percent - F.col("n"))  # of a partner that is not larger itself
    larger = rest.where(greatest * 100 >= F.col("n") * percent).withColumn("class", F.explode(F.sequence(size_class(F.col("n") * percent / 100), size_class(greatest))))
    across = larger.alias("l").join(rest.withColumn("class", size_class(F.col("n"))).alias("r"), ["value", "class"]).where(
        ((F.col("l.n") > F.col("r.n")) | (F.col("l.n") == F.col("r.n")) & (F.col("l.id") < F.col("r.id"))) & (F.col("l.component") != F.col("r.component")) & can_link("l", "r", percent)
        & collide("l", "r", needed) & (differing <= SKETCH_BITS - alike) & (F.array_min(F.array_intersect("l.values", "r.values")) == F.col("value"))
    ).select(F.col("l.id").alias("a"), F.col("r.id").alias("b"))
    more = materialize(confirm(across, sets, percent))
    if not more.isEmpty():
        found = connected_components(links.union(more))

    return (signed.join(groups, ["x", "y"], "left").join(found.withColumnRenamed("node", "first"), "first", "left")
            .select("id", "n", F.when(F.col("n") > 0, F.coalesce("component", "first")).otherwise(F.col("id")).alias("component_id"))
            .select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id"),
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates and whether it is the one to keep."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
