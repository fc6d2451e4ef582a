"""Prepare a document corpus for language-model training, stage by stage.

Each stage is a function of (spark, docs, data_dir) that returns a DataFrame. :func:`run` applies them to the documents of a
folder in order and stores each result, so a stage reads files and a lost executor costs little.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.bpe import encode
from carelake.llm.decontaminate import find_test_items
from carelake.llm.dedup import near_duplicates
from carelake.llm.pii import redact
from carelake.llm.tasks import broadcast_if_small, materialize
from carelake.llm.toxicity import held_out, learn_grammar, score_toxicity
from carelake.session import run_folder

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose toxicity reaches ``TOXIC_FROM``. Null and empty texts stay."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, learn_grammar(docs, labels), into="toxicity_score")
    return scored.where(F.col("toxicity_score") < TOXIC_FROM).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies: the one with the smallest id. Documents without words stay.

    Rows are told apart by their id. Those that share one, or have none, get a number above all ids instead, so each is
    judged by its own text.
    """
    row = "row"
    while row in docs.columns:
        row += "_"
    unnamed = materialize(docs.groupBy(F.col("doc_id").alias("unnamed")).count().where("count > 1 OR unnamed IS NULL").select("unnamed"))
    rows = docs.withColumn(row, F.col("doc_id"))
    if not unnamed.isEmpty():
        same, above = docs["doc_id"].eqNullSafe(F.col("unnamed")), docs.agg(F.coalesce(F.max("doc_id"), F.lit(0)) + 1).first()[0]
        own = materialize(docs.join(broadcast_if_small(unnamed), same, "left_semi").withColumn(row, F.monotonically_increasing_id() + above))
        rows = docs.join(broadcast_if_small(unnamed), same, "left_anti").withColumn(row, F.col("doc_id")).unionByName(own)
    copies = near_duplicates(rows, key=row).where(~F.col("kept")).select(row)
    return rows.join(copies, row, "left_anti").select(*docs.columns)


def drop_test_items(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark. Documents without an id stay."""
    found = find_test_items(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by the name of its kind; no document is dropped."""
    return redact(docs)


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, and where in its bytes each token ends, from which ``bpe.decode`` restores the text."""
    return encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("benchmark items", drop_test_items),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; returns the last one's result."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_folder(spark, "corpus")
    for position, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{position}")
        docs = spark.read.parquet(f"{folder}/{position}")
    return docs
