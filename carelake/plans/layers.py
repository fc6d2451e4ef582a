"""The medallion layers of one data folder, built lazily and shared within a job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import gold, silver
from carelake.sources.tables import RawTables, save_table


class Layers:
    """Silver and gold DataFrames over the raw tables of ``data_dir``.

    Each property is one lazy plan; reusing the same object lets Spark reuse the scans and
    exchanges it shares with other plans of the same job.
    """

    def __init__(self, spark: SparkSession, data_dir: str, silver_from: str | None = None):
        """``silver_from`` names a folder holding published ``silver_<table>`` tables (as
        written by the silver jobs); when given, the cleansed layers are read from there
        instead of being recomputed from the raw sources, so a daily pipeline cleanses each
        source once and every report reads the result."""
        self.spark = spark
        self.raw = RawTables(spark, data_dir)
        self.silver_from = silver_from.rstrip("/") if silver_from else None

    def _silver(self, name: str, build):
        if self.silver_from:
            return self.spark.read.parquet(f"{self.silver_from}/silver_{name}")
        return build()

    @cached_property
    def patients(self) -> DataFrame:
        return self._silver("patients", lambda: silver.silver_patients(self.raw.patients))

    @cached_property
    def encounters(self) -> DataFrame:
        return self._silver("encounters", lambda: silver.silver_encounters(self.raw.encounters))

    @cached_property
    def inpatient(self) -> DataFrame:
        """Cleansed inpatient encounters. Repeated rows are exact copies, so the type filter
        can run before de-duplication, where it is pushed into the Parquet scan."""
        if self.silver_from:
            return self.encounters.where(F.col("encounter_type") == "Inpatient")
        return silver.silver_encounters(self.raw.encounters.where(F.col("encounter_type") == "Inpatient"))

    @cached_property
    def emergency(self) -> DataFrame:
        """Cleansed ED encounters, filtered at the scan like ``inpatient``."""
        if self.silver_from:
            return self.encounters.where(F.col("encounter_type") == "ED")
        return silver.silver_encounters(self.raw.encounters.where(F.col("encounter_type") == "ED"))

    @cached_property
    def conditions(self) -> DataFrame:
        return self._silver("conditions", lambda: silver.silver_conditions(self.raw.conditions))

    @cached_property
    def medications(self) -> DataFrame:
        return self._silver("medications", lambda: silver.silver_medications(self.raw.medications))

    @cached_property
    def vitals(self) -> DataFrame:
        return self._silver("vitals", lambda: silver.silver_vitals(self.raw.vitals))

    @cached_property
    def notes(self) -> DataFrame:
        return self._silver("clinical_notes", lambda: silver.silver_clinical_notes(self.raw.clinical_notes))

    @cached_property
    def claims(self) -> DataFrame:
        return self._silver("claims", lambda: silver.silver_claims(self.raw.claims))

    @cached_property
    def readmissions(self) -> DataFrame:
        return gold.readmissions(self.inpatient)

    @cached_property
    def encounter_summary(self) -> DataFrame:
        return gold.encounter_summary(self.encounters, self.patients)

    @cached_property
    def financial(self) -> DataFrame:
        return gold.financial(self.claims, self.encounters)

    @cached_property
    def population_health(self) -> DataFrame:
        return gold.population_health(self.patients, self.conditions)

    @cached_property
    def patient_360(self) -> DataFrame:
        return gold.patient_360(self.patients, self.encounters, self.claims, self.population_health)

    @cached_property
    def ed_utilization(self) -> DataFrame:
        return gold.ed_utilization(self.emergency, self.patients)

    @cached_property
    def alos(self) -> DataFrame:
        return gold.alos(self.encounters)

    @cached_property
    def chronic_conditions(self) -> DataFrame:
        return gold.chronic_conditions(self.population_health, self.patients)

    @cached_property
    def facility_summary(self) -> DataFrame:
        return gold.facility_summary(self.encounters, self.readmissions)


def publish(df: DataFrame, name: str) -> DataFrame:
    """Overwrite the named table with ``df`` and return the stored table."""
    return save_table(df, name)
