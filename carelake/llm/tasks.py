"""How the operators run numpy code on executors and cut long plans."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.session import materialize, ship_package

__all__ = ["in_batches", "materialize", "worker_table"]

_table: list[tuple] = []


def worker_table(build: Callable, source: object):
    """``build(source)``, kept by a Python worker until it needs another table.

    Workers outlive a job, so tables of earlier jobs would add up. Keep only one, and let the old one go before the new one is built.
    """
    if not _table or _table[0][0] is not build or _table[0][1] != source:
        _table.clear()
        _table.append((build, source, build(source)))
    return _table[0][2]


def in_batches(df: DataFrame, work: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Run ``work`` on every Arrow batch of ``df``; no row leaves its partition."""
    ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from work(batch)

    return df.mapInArrow(run, schema)


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Hint a broadcast of a narrow, stored DataFrame only if it is known to be small; else Spark shuffles it."""
    return df.hint("broadcast") if df.count() <= most_rows else df
