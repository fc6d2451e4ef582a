"""Batch jobs over a folder of raw clinical tables.

Each job takes a SparkSession and the folder holding the raw Parquet sources, and returns
the result as a DataFrame. Jobs that produce a layer table also write it to the catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.functions import codes
from carelake.operators import aggregates, gold, medications, sepsis, silver
from carelake.plans.layers import Layers, publish
from carelake.session import run_folder
from carelake.sources.tables import ingest_bronze, read_csv, read_source, write_csv


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the seven raw sources into ``bronze_*`` tables; one manifest row per source."""
    return ingest_bronze(spark, data_dir, codes.CLINICAL_SOURCES)


def silver_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(Layers(spark, data_dir).patients, "silver_patients")


def silver_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(Layers(spark, data_dir).encounters, "silver_encounters")


def silver_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(Layers(spark, data_dir).conditions, "silver_conditions")


def silver_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(Layers(spark, data_dir).medications, "silver_medications")


def silver_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(Layers(spark, data_dir).vitals, "silver_vitals")


def silver_clinical_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(Layers(spark, data_dir).notes, "silver_clinical_notes")


def silver_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(Layers(spark, data_dir).claims, "silver_claims")


def clamp_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.clamp_vitals(read_source(spark, data_dir, "vitals"))


def gold_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(Layers(spark, data_dir).readmissions, "gold_readmissions")


def gold_encounter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(Layers(spark, data_dir).encounter_summary, "gold_encounter_summary")


def gold_financial(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(Layers(spark, data_dir).financial, "gold_financial")


def gold_population_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(Layers(spark, data_dir).population_health, "gold_population_health")


def gold_patient_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(Layers(spark, data_dir).patient_360, "gold_patient_360")


def gold_facility_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(Layers(spark, data_dir).facility_summary, "gold_facility_summary")


def gold_ed_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(Layers(spark, data_dir).ed_utilization, "gold_ed_utilization")


def gold_alos(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(Layers(spark, data_dir).alos, "gold_alos")


def gold_chronic_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    return publish(Layers(spark, data_dir).chronic_conditions, "gold_chronic_conditions")


def medication_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which medications continue, stop or begin at each inpatient discharge, and which double a drug class."""
    layers = Layers(spark, data_dir)
    return medications.medication_reconciliation(layers.encounters, layers.medications)


def medication_adherence(spark: SparkSession, data_dir: str) -> DataFrame:
    return medications.medication_adherence(Layers(spark, data_dir).medications)


def sepsis_response_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether alerts found sepsis, and how soon antibiotics followed, for each encounter with either."""
    layers = Layers(spark, data_dir)
    return sepsis.sepsis_response_review(layers.encounters, layers.vitals, layers.conditions, layers.medications)


def high_utilizers(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.high_utilizers(Layers(spark, data_dir).patient_360)


def patient_mix_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.patient_mix_counts(Layers(spark, data_dir).patients)


def readmission_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.readmission_overview(Layers(spark, data_dir).readmissions)


def readmission_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.readmission_by_diagnosis(Layers(spark, data_dir).readmissions)


def alos_by_diagnosis(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.alos_by_diagnosis(Layers(spark, data_dir).alos)


def monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.monthly_volume(Layers(spark, data_dir).encounters)


def payer_denials(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.payer_denials(Layers(spark, data_dir).claims)


def condition_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.condition_prevalence(Layers(spark, data_dir).population_health)


def patient_condition_list(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.patient_condition_list(Layers(spark, data_dir).conditions)


def chronic_condition_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.chronic_condition_ranking(Layers(spark, data_dir).chronic_conditions)


def top_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.top_diagnoses(Layers(spark, data_dir).encounters)


def sample_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.sample_notes(Layers(spark, data_dir).notes)


def patients_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export cleansed patients as CSV and return the export read back as strings."""
    path = f"{run_folder(spark, 'patients_csv_export')}/patients_csv"
    frame = silver.patients_export_frame(read_source(spark, data_dir, "patients"))
    write_csv(frame, path, silver.PATIENT_SOURCE_COLUMNS)
    schema = ", ".join(f"`{c}` STRING" for c in silver.PATIENT_SOURCE_COLUMNS)
    return read_csv(spark, path, schema, multi_line=True)
