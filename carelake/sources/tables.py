"""Scans, sources and sinks: raw tables with declared schemas, CSV, named tables.

Every reader takes its location as an argument. Writers overwrite, so re-running a job gives
the same tables.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.sources.schemas import raw_schema


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(raw_schema(name)).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy accessors for the raw sources of one folder; each access is a fresh scan."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_source(self.spark, self.data_dir, name)

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.data_dir, name)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read CSV with a header, ``"`` quoting and doubled-quote escapes.

    A declared schema is the default way; without one every column is read as a string, so
    zip codes and clock times are never coerced. ``multi_line`` allows quoted line breaks but
    makes each file a single split, so keep it for text-heavy sources.
    """
    reader = spark.read.option("header", True).option("quote", '"').option("escape", '"')
    reader = reader.option("multiLine", multi_line).option("encoding", "UTF-8")
    # Keep spaces as written; an unquoted empty field is NULL, a quoted "" an empty string.
    reader = reader.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    reader = reader.option("nullValue", "\u0000").option("emptyValue", "")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None) -> None:
    """Write UTF-8 CSV with a header and a fixed column order, quoting where needed."""
    out = df.select(*columns) if columns else df
    (out.write.mode("overwrite").option("header", True).option("quote", '"').option("escape", '"')
        .option("encoding", "UTF-8").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""').csv(path))


def table_location(spark: SparkSession, name: str) -> str:
    """The folder of a named table under the session's warehouse."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def save_table(df: DataFrame, name: str, fmt: str = "parquet", partition_by: Sequence[str] = (),
               path: str | None = None) -> DataFrame:
    """Overwrite the named table's folder with ``df``, register the table, return it re-read.

    The table is written to its own folder (under the warehouse unless ``path`` is given)
    and registered as an external table, so a rerun replaces an earlier run even when the
    catalog does not outlive the session. Reading back cuts the lineage: later stages start
    from files, and a lost executor does not recompute the whole plan.
    """
    spark = df.sparkSession
    location = path or table_location(spark, name)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(location)
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType == "EXTERNAL":
            # Re-point the catalog entry; dropping an external table leaves its files alone.
            spark.sql(f"DROP TABLE IF EXISTS {name}")
            spark.catalog.createTable(name, path=location, source=fmt)
        else:
            spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=location, source=fmt)
    return spark.read.format(fmt).load(location)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by simple or qualified name, or run SQL text when given a query."""
    text = name.strip()
    if text.lower().startswith(("select ", "with ")):
        return spark.sql(text)
    return spark.table(text)


def ensure_table(spark: SparkSession, name: str, schema: StructType, fmt: str = "parquet",
                 location: str | None = None, partition_by: Sequence[str] = ()) -> None:
    """Create the table if absent; otherwise add any declared columns it lacks.

    Files that lie at ``location`` already become the table's rows.
    """
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        if location:  # appending nothing creates the folder and leaves files that it holds
            spark.createDataFrame([], schema).write.format(fmt).mode("append").partitionBy(*partition_by).save(location)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING {fmt}{parts}" + (f" LOCATION '{location}'" if location else ""))
        if partition_by and location:
            spark.sql(f"ALTER TABLE {name} RECOVER PARTITIONS")
        return
    present = {f.name for f in spark.table(name).schema.fields}
    missing = [f for f in schema.fields if f.name not in present]
    if missing:
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in missing)
        spark.sql(f"ALTER TABLE {name} ADD COLUMNS ({cols})")


def append_records(spark: SparkSession, rows: Iterable[tuple] | Iterable[dict], schema: StructType | str,
                   table: str | None = None, path: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Type literal records with a schema and append them to a table or folder."""
    df = spark.createDataFrame(list(rows), schema)
    if table:
        df.write.mode("append").format(fmt).saveAsTable(table)
        return spark.table(table)
    if path:
        df.write.mode("append").format(fmt).save(path)
        return spark.read.format(fmt).load(path)
    return df


def ingest_bronze(spark: SparkSession, data_dir: str, names: Sequence[str], fmt: str = "parquet",
                  prefix: str = "bronze_", source_format: str = "parquet") -> DataFrame:
    """Load each raw source unchanged into ``bronze_<name>`` and report rows and columns.

    Sources are read with their declared schemas, from Parquet or from CSV files named
    ``<name>.csv``. Tables are overwritten, so a rerun gives the same tables and manifest.
    """
    reports = []
    for name in names:
        if source_format == "csv":
            src = read_csv(spark, f"{data_dir.rstrip('/')}/{name}.csv", raw_schema(name),
                           multi_line=(name == "clinical_notes"))
        else:
            src = read_source(spark, data_dir, name)
        written = save_table(src, f"{prefix}{name}", fmt=fmt)
        reports.append(
            written.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name.lower()).alias("table_name"),
                F.col("row_count").cast("long"),
                F.lit(len(written.columns)).cast("int").alias("column_count"),
            )
        )
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
