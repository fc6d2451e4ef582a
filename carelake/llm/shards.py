"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.tasks import materialize


def assign_shards(docs: DataFrame, shards: int = 40, overhead: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Cut the documents, in key order, into ``shards`` runs of nearly equal bytes.

    A document weighs its UTF-8 bytes plus ``overhead``. Range partitions are summed on their
    own, and the running total of these sums (one row for each partition) places every row in
    the whole corpus. The shard is where the middle of the document falls, so a shard misses
    its equal share by less than one document at either end.

    Returns key, size, text_crc32, shard and slot (the position in the shard, from 0). A null
    text weighs ``overhead``. Null keys come first. Rows with equal keys are ordered by their text's
    checksum and size. An empty table gives no rows. Other columns are not read.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    order = [key, "text_crc32", "size"]
    rows = materialize(
        docs.select(F.col(key), (F.octet_length(body) + overhead).cast("long").alias("size"), F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"))
        .repartitionByRange(*order).withColumn("part", F.spark_partition_id()))

    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    parts = rows.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy(F.lit(0))).alias("total"))

    within = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = (rows.withColumns({"upto": F.sum("size").over(within), "nth": F.count("*").over(within)})
              .join(F.broadcast(parts), "part")
              .select(key, "size", "text_crc32",
                      F.least(F.floor((F.col("bytes_before") + F.col("upto") - F.col("size") / 2) / F.col("total") * shards), F.lit(shards - 1)).cast("int").alias("shard"),
                      (F.col("rows_before") + F.col("nth") - 1).alias("row")))
    placed = materialize(placed)
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(key, "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, ready to be written and read in parallel."""
    placed = assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
