"""Global ranks and running totals without a single-partition window.

A window with no ``partitionBy`` moves every row to one task. Here rows are put in ordered
buckets of the sort key instead (boundaries from approximate quantiles): each bucket computes
its own running sums, the per-bucket totals (one row per bucket) give each bucket its offset,
and the two are added. The work and memory per task stay bounded by one bucket of the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _bucketed(df: DataFrame, bucket_key: str, n: int, descending: bool) -> DataFrame:
    """Add ``_pid``, the bucket of each row: its key's place among ``n - 1`` quantile boundaries, found by binary search.

    The boundaries are computed once (a few numbers) and applied as a pure function of the
    key, so every plan branch that uses the buckets agrees on them, equal keys share a bucket
    and bucket order follows key order.
    """
    probs = [i / n for i in range(1, n)]
    bounds = sorted(set(df.approxQuantile(bucket_key, probs, 0.001))) if n > 1 else []
    key, last = F.col(bucket_key), len(bounds)
    place = F.lit(0)
    if bounds:
        splits = [float("-inf"), *bounds, float("inf")]
        df = Bucketizer(splits=splits, inputCol="_key", outputCol="_place", handleInvalid="keep").transform(df.withColumn("_key", key.cast("double")))
        place = F.least(F.col("_place"), F.lit(last)).cast("int")
    if descending:
        pid = F.when(key.isNull(), F.lit(last + 1)).otherwise(F.lit(last) - place)
    else:
        pid = F.when(key.isNull(), F.lit(-1)).otherwise(place)
    return df.withColumn("_pid", pid).drop("_key", "_place")


def running_totals(df: DataFrame, key: str, sums: Sequence[str], descending: bool = False,
                   partition_cols: Sequence[str] = (), num_partitions: int | None = None,
                   inclusive: bool = True, bucket_key: str | None = None) -> DataFrame:
    """Add ``run_<col>``: the sum of ``col`` over rows ordered before (and, when ``inclusive``,
    at) each row by ``key`` within ``partition_cols``.

    Rows with equal (partition, key) must be pre-aggregated to one row when ties should share
    a total. ``key`` must be orderable; ``descending`` reverses the order; NULL keys come
    first ascending and last descending. Buckets are taken from the numeric ``bucket_key``
    (default ``key``), which must order rows consistently with ``key``.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_first()
    parts = list(partition_cols)
    bucketed = _bucketed(df, bucket_key or key, n, descending)
    local_frame = (Window.partitionBy("_pid", *parts).orderBy(order)
                   .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = bucketed.withColumns({f"_loc_{s}": F.sum(s).over(local_frame) for s in sums})
    totals = bucketed.groupBy("_pid", *parts).agg(*[F.sum(s).alias(f"_tot_{s}") for s in sums])
    before = Window.partitionBy(*parts).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) if parts \
        else Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per bucket (and partition value): small, so it is broadcast to the rows.
    offsets = totals.select("_pid", *parts, *[F.coalesce(F.sum(f"_tot_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums])
    joined = local.join(F.broadcast(offsets), ["_pid", *parts], "left")
    out = {}
    for s in sums:
        run = F.col(f"_off_{s}") + F.col(f"_loc_{s}")
        out[f"run_{s}"] = run if inclusive else run - F.col(s)
    return joined.withColumns(out).drop("_pid", *[f"_loc_{s}" for s in sums], *[f"_off_{s}" for s in sums])


def competition_rank(df: DataFrame, key: str, descending: bool = True, name: str = "rank",
                     partition_cols: Sequence[str] = ()) -> DataFrame:
    """Standard competition rank (1, 2, 2, 4) of each row by ``key``; NULL keys rank last."""
    parts = list(partition_cols)
    hist = df.groupBy(*parts, key).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(hist, key, ["_n"], descending=descending, partition_cols=parts, inclusive=False)
    ranks = ranked.select(*[F.col(p).alias(f"_rp_{p}") for p in parts], F.col(key).alias("_rk"),
                          (F.col("run__n") + 1).cast("int").alias(name))
    cond = [F.col(p).eqNullSafe(F.col(f"_rp_{p}")) for p in parts] + [F.col(key).eqNullSafe(F.col("_rk"))]
    joined = df.join(ranks, cond, "left")
    return joined.drop("_rk", *[f"_rp_{p}" for p in parts])


def top_ranks(df: DataFrame, key: str, max_rank: int, descending: bool = True) -> DataFrame:
    """Rows whose competition rank by ``key`` is at most ``max_rank`` (ties kept).

    Only a histogram of the key's distinct values is ranked; the rows are then filtered by
    a semi-join against the qualifying values.
    """
    hist = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    ranked = running_totals(hist, key, ["_n"], descending=descending, inclusive=False)
    keep = ranked.where((F.col("run__n") + 1) <= max_rank).select(F.col(key).alias("_rk"))
    return df.join(keep, F.col(key).eqNullSafe(F.col("_rk")), "left_semi")
