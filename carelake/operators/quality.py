"""Data-quality audits: null profiles, table health, referential integrity, catalog coverage,
column footprint and validity checks.

Each table is profiled by one aggregation pass over all of its columns, then unpivoted, so
the cost is one scan per table rather than one job per column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, TimestampType, DateType

from carelake.functions import codes
from carelake.functions.exprs import count_if, pct_half_up


def _unpivot_counts(df: DataFrame, table: str) -> DataFrame:
    """One row per column: (table_name, column_name, rows, null_count)."""
    cols = df.columns
    agg = df.agg(F.count(F.lit(1)).alias("_rows"), *[count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count")) for i, c in enumerate(cols)])
    return agg.select(F.lit(table).alias("table_name"), "_rows", F.explode(pairs).alias("p")).select(
        "table_name", F.col("p.column_name").alias("column_name"), F.col("_rows").alias("rows"),
        F.col("p.null_count").alias("null_count"))


def _null_status(pct):
    return (F.when(pct > codes.NULL_RED_ABOVE, "red").when(pct > codes.NULL_YELLOW_ABOVE, "yellow").otherwise("green"))


def null_profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null count, percent (1 decimal) and traffic light of every column with a NULL."""
    out = None
    for name, df in tables.items():
        u = _unpivot_counts(df, name).where(F.col("null_count") > 0)
        u = u.select("table_name", "column_name", "null_count", pct_half_up("null_count", "rows", 1).alias("null_pct"))
        out = u if out is None else out.unionByName(u)
    return out.withColumn("status", _null_status(F.col("null_pct")))


def quality_summary(tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """Per table rows, columns, columns with NULLs, worst null percent and a status.

    Each table is read here, on its own. One given as ``None`` or with files that cannot be read
    still gets a row, marked critical.
    """
    spark = next((df.sparkSession for df in tables.values() if df is not None), None)
    if spark is None:
        raise ValueError("none of the tables could be opened")
    rows = []
    for name, df in tables.items():
        try:
            rows.append(tuple(_health(name, df).first()) if df is not None else (name, None, None, None, None))
        except (PySparkException, Py4JJavaError):
            rows.append((name, None, None, None, None))
    out = spark.createDataFrame(rows, "table_name string, row_count long, column_count int, columns_with_nulls int, max_null_pct double")
    m = F.col("max_null_pct")
    status = (F.when(m.isNull(), "critical").when(m < codes.TABLE_OK_BELOW, "ok")
              .when(m < codes.TABLE_WARNING_BELOW, "warning").otherwise("critical"))
    return out.withColumn("status", status)


def _health(name: str, df: DataFrame) -> DataFrame:
    """One row with the counts of a table."""
    u = _unpivot_counts(df, name).withColumn("_pct", pct_half_up("null_count", "rows", 1))
    return u.groupBy("table_name").agg(
        F.first("rows").cast("long").alias("row_count"), F.count(F.lit(1)).cast("int").alias("column_count"),
        count_if(F.col("null_count") > 0).cast("int").alias("columns_with_nulls"),
        F.coalesce(F.max(F.when(F.col("null_count") > 0, F.col("_pct"))), F.lit(0.0)).alias("max_null_pct"))


def orphan_keys(checks: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """Distinct child keys with no parent, per named check (child, key, parent, key).

    NULL is one distinct child value and matches only a NULL parent key.
    """
    out = None
    for name, child, ckey, parent, pkey in checks:
        kids = child.select(F.col(ckey).alias("_k")).distinct()
        parents = parent.select(F.col(pkey).alias("_p")).distinct()
        orphans = kids.join(parents, kids["_k"].eqNullSafe(parents["_p"]), "left_anti")
        g = orphans.agg(F.count(F.lit(1)).alias("orphan_count"),
                        F.array_sort(F.collect_list(F.coalesce(F.col("_k"), F.lit("\u0000NULL")))).alias("_list"))
        r = g.select(F.lit(name).alias("check_name"), "orphan_count",
                     F.array_join(F.transform("_list", lambda x: F.when(x == "\u0000NULL", "NULL").otherwise(x)), ",").alias("orphans"))
        out = r if out is None else out.unionByName(r)
    return out


def _described() -> F.Column:
    d = F.col("description")
    return d.isNotNull() & (F.regexp_replace(d, r"^\s+|\s+$", "") != "")


def description_coverage(catalog: DataFrame) -> DataFrame:
    """Description coverage per object kind and overall, with undescribed objects listed."""
    c = catalog.dropDuplicates(["kind", "table_name", "name"])
    g = c.rollup("kind").agg(
        F.grouping_id().alias("_gid"), F.count(F.lit(1)).alias("objects"), count_if(_described()).alias("described"),
        F.array_sort(F.collect_list(F.when(~_described(), F.concat_ws(".", "table_name", "name")))).alias("_u"))
    band = (F.when(F.col("described") == F.col("objects"), "complete")
            .when(F.col("described") * 100 >= F.col("objects") * 80, "good").otherwise("needs work"))
    return g.select(F.when(F.col("_gid") == 1, "all").otherwise(F.col("kind")).alias("kind"), "objects", "described",
                    pct_half_up("described", "objects", 1).alias("coverage_pct"), band.alias("band"),
                    F.array_join("_u", ", ").alias("undescribed"))


def duplicate_column_names(catalog: DataFrame) -> DataFrame:
    cols = catalog.where(F.col("kind") == "column")
    g = cols.groupBy("name").agg(F.array_sort(F.collect_set("table_name")).alias("_t"))
    return g.where(F.size("_t") >= 2).select("name", F.size("_t").cast("long").alias("table_count"),
                                             F.array_join("_t", ", ").alias("tables"))


def _bytes(df: DataFrame, c: str):
    t = df.schema[c].dataType
    x = F.col(f"`{c}`")
    if isinstance(t, StringType):
        return F.coalesce(F.sum(F.octet_length(x)), F.lit(0)).cast("long")
    if isinstance(t, BooleanType):
        return F.count(x).cast("long")
    if isinstance(t, (NumericType, TimestampType, DateType)):
        return (F.count(x) * 8).cast("long")
    return F.coalesce(F.sum(F.octet_length(x.cast("string"))), F.lit(0)).cast("long")


def column_footprint(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Distinct values, bytes and share of its table for every column, one pass per table."""
    out = None
    for name, df in tables.items():
        cols = df.columns
        agg = df.agg(*[F.countDistinct(F.col(f"`{c}`")).alias(f"d{i}") for i, c in enumerate(cols)],
                     *[_bytes(df, c).alias(f"b{i}") for i, c in enumerate(cols)])
        total = sum((F.col(f"b{i}") for i in range(1, len(cols))), F.col("b0"))
        pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"d{i}").alias("distinct_values"),
                                   F.col(f"b{i}").alias("bytes")) for i, c in enumerate(cols)])
        r = agg.select(total.alias("_total"), F.explode(pairs).alias("p")).select(
            F.lit(name).alias("table_name"), F.col("p.column_name").alias("column_name"),
            F.col("p.distinct_values").cast("long").alias("distinct_values"), F.col("p.bytes").alias("bytes"),
            F.coalesce(pct_half_up("p.bytes", "_total", 2), F.lit(0.0)).alias("share_pct"))
        out = r if out is None else out.unionByName(r)
    return out


# Plausible ranges per raw column (inclusive; None means unbounded).
VALID_RANGES = [
    ("patients", "age", 18, 90), ("patients", "risk_score", 0.5, 4.5),
    ("encounters", "length_of_stay_days", 0, None), ("encounters", "total_charges", 0, None),
    ("claims", "claim_amount", 0, None),
    ("vitals", "heart_rate", 40, 180), ("vitals", "systolic_bp", 60, 220), ("vitals", "diastolic_bp", 40, 130),
    ("vitals", "temperature_f", 95, 106), ("vitals", "respiratory_rate", 8, 40), ("vitals", "spo2_percent", 70, 100),
]


def validity_checks(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Duplicate keys (first column) per table and out-of-range values per listed column."""
    out = None
    for name, df in tables.items():
        key = df.columns[0]
        dup = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).agg(count_if(F.col("_n") > 1).alias("violations"))
        rows = [dup.select(F.lit(name).alias("table_name"), F.lit("duplicate_key").alias("check"),
                           F.lit(key).alias("column"), "violations")]
        ranges = [(c, lo, hi) for t, c, lo, hi in VALID_RANGES if t == name]
        if ranges:
            aggs = []
            for c, lo, hi in ranges:
                x = F.col(c)
                bad = (x < lo) if hi is None else ((x < lo) | (x > hi))
                aggs.append(count_if(x.isNotNull() & bad).alias(c))
            r = df.agg(*aggs)
            pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("violations")) for c, _, _ in ranges])
            rows.append(r.select(F.lit(name).alias("table_name"), F.lit("out_of_range").alias("check"),
                                 F.explode(pairs).alias("p")).select("table_name", "check", "p.column", "p.violations"))
        for r in rows:
            out = r if out is None else out.unionByName(r)
    return out
