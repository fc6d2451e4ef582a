"""Measure evaluations, report datasets and analyses over one folder of raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import analyses, forecast, measures
from carelake.plans.layers import Layers


def _model(layers: Layers, with_ed: bool = False) -> measures.StarSchema:
    return measures.reporting_model(
        layers.patients, layers.encounter_summary, layers.readmissions, layers.financial,
        layers.population_health, ed_util=layers.ed_utilization if with_ed else None,
        chronic=layers.chronic_conditions)


def kpi_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.kpi_measures(_model(Layers(spark, data_dir)))


def denial_rate_by_insurance(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.denial_rate_by_insurance(_model(Layers(spark, data_dir)))


def evaluate_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline measures of female patients by age group, across four fact tables."""
    layers = Layers(spark, data_dir)
    return measures.evaluate_measures(
        _model(layers),
        ["total_encounters", "ed_visits", "avg_length_of_stay", "readmission_rate", "total_revenue",
         "collection_rate", "diabetes_prevalence"],
        by=[("silver_patients", "age_group")],
        filters=[("silver_patients", F.col("gender").isin("Female", "F"))],
    )


def kpi_status(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return measures.kpi_status(layers.readmissions, layers.encounters, layers.claims)


def volume_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.volume_report(Layers(spark, data_dir).encounter_summary)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.quality_report(Layers(spark, data_dir).readmissions)


def collection_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.collection_matrix(Layers(spark, data_dir).financial)


def prevalence_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return measures.prevalence_by_segment(layers.population_health, layers.patients)


def top_facility_by_los(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.top_facility_by_los(Layers(spark, data_dir).encounter_summary)


def top_patients_by_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return measures.top_patients_by_encounters(layers.encounter_summary, layers.patients)


def supplementary_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return measures.evaluate_measures(
        _model(Layers(spark, data_dir), with_ed=True),
        ["avg_charges_per_encounter", "total_denied_amount", "frequent_flyer_patients", "facility_count"])


def readmission_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.readmission_drivers(Layers(spark, data_dir).readmissions)


def ed_readmission_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return analyses.ed_readmission_correlation(layers.readmissions, layers.encounters)


def charge_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.charge_outliers(Layers(spark, data_dir).patient_360)


def diagnosis_resource_use(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.diagnosis_resource_use(Layers(spark, data_dir).encounters)


def frequent_flyer_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return analyses.frequent_flyer_diagnoses(layers.emergency, layers.ed_utilization)


def payment_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.payment_velocity(Layers(spark, data_dir).claims)


def bed_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return analyses.bed_occupancy(layers.encounters, layers.raw.facilities)


def monthly_kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return analyses.monthly_kpi_trend(layers.encounter_summary, layers.readmissions, layers.financial)


def period_over_period(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return analyses.period_over_period(layers.encounters, layers.readmissions)


def rolling_admissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.rolling_admissions(Layers(spark, data_dir).encounters)


def segment_share(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return analyses.segment_share(layers.patients, layers.claims)


def facility_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return analyses.facility_scorecard(layers.encounters, layers.readmissions, layers.financial)


def provider_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return analyses.provider_scorecard(layers.encounters, layers.patients, layers.readmissions)


def cohort_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return analyses.cohort_outcomes(layers.readmissions, layers.population_health, layers.patients, layers.encounters)


def readmission_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.readmission_episodes(Layers(spark, data_dir).readmissions)


def denial_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.denial_reasons(Layers(spark, data_dir).claims)


def sensor_glitches(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyses.sensor_glitches(Layers(spark, data_dir).vitals)


def revenue_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    layers = Layers(spark, data_dir)
    return analyses.revenue_leakage(layers.encounters, layers.claims)


def excess_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facilities whose patients come back more often than patients like theirs do elsewhere, as penalties fall on them."""
    layers = Layers(spark, data_dir)
    return analyses.excess_readmissions(layers.readmissions, layers.patients)


def encounter_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.encounter_forecast(Layers(spark, data_dir).encounters)
