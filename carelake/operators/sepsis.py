"""Sepsis care: alerts, diagnoses and antibiotics of each encounter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions.exprs import count_if

SEPSIS_CODES = ("A40", "A41")  # ICD-10: streptococcal and other sepsis


def utc_day(timestamp: str) -> Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(timestamp)) / 86_400).cast("int"))


def sepsis_response_review(encounters: DataFrame, vitals: DataFrame, conditions: DataFrame, medications: DataFrame) -> DataFrame:
    """Encounters with a SIRS alert or a sepsis diagnosis: whether the one came with the other, and the days until the first antibiotic.

    Readings, conditions and orders are reduced to one row per encounter before they are joined.
    """
    def is_sepsis(code: str) -> Column:
        return F.coalesce(F.substring(F.col(code), 1, 3).isin(*SEPSIS_CODES), F.lit(False))

    alert = F.coalesce(F.col("sirs_alert"), F.lit(False))
    readings = vitals.groupBy("encounter_id").agg(
        F.count("*").alias("readings"), count_if(alert).alias("alert_readings"), F.min(F.when(alert, F.col("timestamp"))).alias("first_alert_at"))
    diagnosed = conditions.where(is_sepsis("condition_code")).select("encounter_id", F.lit(True).alias("coded")).distinct()
    antibiotics = medications.where(F.lower(F.trim("medication_class")) == "antibiotic").groupBy("encounter_id").agg(F.min("start_date").alias("first_antibiotic"))
    stays = encounters.select("encounter_id", "patient_id", "facility_name", is_sepsis("primary_diagnosis_code").alias("primary"))
    stays = stays.join(readings, "encounter_id", "left").join(diagnosed, "encounter_id", "left").withColumn(
        "sepsis_diagnosed", F.col("primary") | F.coalesce("coded", F.lit(False))).where("sepsis_diagnosed OR alert_readings > 0")
    return stays.join(antibiotics, "encounter_id", "left").select(
        "encounter_id", "patient_id", "facility_name", F.coalesce("readings", F.lit(0)).alias("readings"), F.coalesce("alert_readings", F.lit(0)).alias("alert_readings"),
        "sepsis_diagnosed", "first_alert_at", "first_antibiotic", F.datediff("first_antibiotic", utc_day("first_alert_at")).alias("days_to_antibiotic"))
