"""Session helpers: a configured SparkSession and shared storage folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def get_session(master: str | None = None, app_name: str = "carelake", **conf: str) -> SparkSession:
    """Build or reuse a SparkSession with the settings the jobs assume (AQE on, UTC clock)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_DEFAULTS, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names storage every executor can reach. Only when it is unset
    (a laptop or a test) does this pick a fresh local folder and record it in the session.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = tempfile.mkdtemp(prefix="carelake-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/carelake/{name}/{uuid.uuid4().hex}"




def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per SparkContext).

    Python functions run by ``mapInPandas`` refer to this package's modules; when the package
    is not installed on the executors, a zip of it is added with ``addPyFile``.
    """
    import importlib.util
    import zipfile

    sc = spark.sparkContext
    if getattr(sc, "_carelake_shipped", False):
        return
    root = os.path.dirname(os.path.abspath(__file__))
    spec = importlib.util.find_spec("carelake")
    if spec is None or not spec.origin:
        return
    folder = tempfile.mkdtemp(prefix="carelake-pyfiles-")
    archive = os.path.join(folder, "carelake.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.join("carelake", os.path.relpath(full, root)))
    sc.addPyFile(archive)
    sc._carelake_shipped = True


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and continue from the written copy.

    Used for small intermediate results that several later steps read: they are computed
    once, and a lost executor recomputes from the files rather than the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
