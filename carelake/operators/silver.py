"""Silver layer: one cleansed row per source key, typed columns and derived attributes.

Raw rows repeat as exact copies, so each table is reduced to one row per id with
``dropDuplicates`` on the id: a hash-partitioned shuffle on a near-unique key, which stays
balanced however skewed the other columns are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.functions import codes
from carelake.functions.exprs import (
    band, clamp, prefix_category, round_half_up, strict_date, utc_timestamp,
)


def _distinct(df: DataFrame, key: str) -> DataFrame:
    return df.dropDuplicates([key])


def age_group(age: Column) -> Column:
    return band(age, codes.AGE_GROUPS, codes.AGE_GROUP_LAST)


def risk_category(score: Column) -> Column:
    return band(score, codes.RISK_CATEGORIES, codes.RISK_CATEGORY_LAST)


def los_category(los: Column) -> Column:
    expr = None
    for bound, label in codes.LOS_BANDS:
        cond = los <= bound
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(codes.LOS_BAND_LAST)


def condition_category(code: Column) -> Column:
    return prefix_category(code, codes.CONDITION_PREFIXES, codes.CONDITION_EXACT, codes.OTHER_CATEGORY)


def silver_patients(patients: DataFrame) -> DataFrame:
    """Typed patients with ``age_group`` and ``risk_category`` (NULLs fall in the last band)."""
    p = _distinct(patients, "patient_id")
    age = F.col("age").cast("int")
    risk = F.col("risk_score").cast("double")
    return p.select(
        "patient_id", "first_name", "last_name",
        strict_date("date_of_birth").alias("date_of_birth"),
        age.alias("age"), "gender", "race", "zip_code", "city", "state", "insurance_type",
        "primary_care_provider", risk.alias("risk_score"),
        age_group(age).alias("age_group"),
        risk_category(risk).alias("risk_category"),
    )


def silver_encounters(encounters: DataFrame) -> DataFrame:
    """Typed encounters with calendar attributes and a length-of-stay band."""
    e = _distinct(encounters, "encounter_id")
    d = strict_date("encounter_date")
    los = F.col("length_of_stay_days").cast("int")
    dow = F.dayofweek(d)
    return e.select(
        "encounter_id", "patient_id", d.alias("encounter_date"), "encounter_time",
        strict_date("discharge_date").alias("discharge_date"), "encounter_type", "facility_id",
        "facility_name", "department", "primary_diagnosis_code", "primary_diagnosis_description",
        "attending_provider", "discharge_disposition", los.alias("length_of_stay_days"),
        F.col("total_charges").cast("double").alias("total_charges"),
        F.date_format(d, "yyyy-MM").alias("encounter_month"),
        F.year(d).alias("encounter_year"),
        F.quarter(d).alias("encounter_quarter"),
        dow.alias("day_of_week"),
        F.when(d.isNotNull(), dow.isin(1, 7)).alias("is_weekend"),
        los_category(los).alias("los_category"),
    )


def silver_conditions(conditions: DataFrame) -> DataFrame:
    """Typed conditions with a category from the ICD-10 code."""
    c = _distinct(conditions, "condition_id")
    return c.select(
        "condition_id", "patient_id", "encounter_id", "condition_code", "condition_description",
        "condition_type", strict_date("date_diagnosed").alias("date_diagnosed"), "status",
        condition_category(F.col("condition_code")).alias("condition_category"),
    )


def silver_medications(medications: DataFrame) -> DataFrame:
    """Medication orders with parsed start and end dates."""
    m = _distinct(medications, "medication_id")
    return m.select(
        "medication_id", "patient_id", "encounter_id", "medication_name", "medication_class",
        "dosage", "frequency", "prescriber", strict_date("start_date").alias("start_date"),
        strict_date("end_date").alias("end_date"), "status",
    )


def sirs_criteria(temp: Column, hr: Column, rr: Column) -> tuple[Column, Column, Column]:
    """The three SIRS criteria as nullable booleans; boundary values do not count."""
    fever = (temp > codes.SIRS_TEMP_HIGH) | (temp < codes.SIRS_TEMP_LOW)
    return fever, hr > codes.SIRS_HEART_RATE, rr > codes.SIRS_RESP_RATE


def sirs_count(temp: Column, hr: Column, rr: Column) -> Column:
    """Number of SIRS criteria met; a NULL measure counts as not met."""
    total = None
    for c in sirs_criteria(temp, hr, rr):
        term = F.when(c, 1).otherwise(0)
        total = term if total is None else total + term
    return total.cast("int")


def silver_vitals(vitals: DataFrame) -> DataFrame:
    """Typed readings, the strict three-criterion SIRS flag and the two-of-three count.

    Copies of a reading share its encounter, so readings are dealt out by encounter: the shuffle
    that brings copies together also serves the sums and joins per encounter that follow.
    """
    v = vitals.repartition("encounter_id").dropDuplicates(["vital_id", "encounter_id"])
    hr = F.col("heart_rate").cast("int")
    temp = F.col("temperature_f").cast("double")
    rr = F.col("respiratory_rate").cast("int")
    fever, tachy, tachyp = sirs_criteria(temp, hr, rr)
    met = sirs_count(temp, hr, rr)
    return v.select(
        "vital_id", "patient_id", "encounter_id", "facility_name", "department",
        utc_timestamp("timestamp").alias("timestamp"),
        hr.alias("heart_rate"),
        F.col("systolic_bp").cast("int").alias("systolic_bp"),
        F.col("diastolic_bp").cast("int").alias("diastolic_bp"),
        temp.alias("temperature_f"),
        rr.alias("respiratory_rate"),
        F.col("spo2_percent").cast("int").alias("spo2_percent"),
        F.col("pain_level").cast("int").alias("pain_level"),
        (fever & tachy & tachyp).alias("is_sirs_positive"),
        met.alias("sirs_criteria_met"),
        (met >= codes.SIRS_ALERT_MIN_CRITERIA).alias("sirs_alert"),
    )


def silver_clinical_notes(notes: DataFrame) -> DataFrame:
    """Notes with a parsed date; the text, escaped line breaks included, is kept as is."""
    n = _distinct(notes, "note_id")
    return n.select(
        "note_id", "patient_id", "encounter_id", strict_date("note_date").alias("note_date"),
        "note_type", "provider", "note_text",
    )


def silver_claims(claims: DataFrame) -> DataFrame:
    """Typed claims with a payment ratio (ratios above 1 kept) and a denial flag."""
    c = _distinct(claims, "claim_id")
    amount = F.col("claim_amount").cast("double")
    paid = F.col("paid_amount").cast("double")
    ratio = (
        F.when(paid.isNull(), F.lit(None).cast("double"))
        .when(amount > 0, round_half_up(paid / amount, 4))
        .otherwise(F.lit(0.0))
    )
    return c.select(
        "claim_id", "patient_id", "encounter_id", strict_date("claim_date").alias("claim_date"),
        "payer", "payer_type", amount.alias("claim_amount"), paid.alias("paid_amount"),
        F.col("denied_amount").cast("double").alias("denied_amount"),
        F.col("patient_responsibility").cast("double").alias("patient_responsibility"),
        "denial_reason", "claim_status",
        F.col("days_to_payment").cast("int").alias("days_to_payment"),
        ratio.alias("payment_ratio"),
        F.coalesce(F.col("claim_status") == "Denied", F.lit(False)).alias("is_denied"),
    )


def sirs_score(readings: DataFrame, temp: str = "temperature_f", hr: str = "heart_rate",
               rr: str = "respiratory_rate") -> DataFrame:
    """Add ``sirs_criteria_met`` and ``sirs_alert`` (two or more criteria) to any readings."""
    met = sirs_count(F.col(temp), F.col(hr), F.col(rr))
    return readings.withColumns({
        "sirs_criteria_met": met,
        "sirs_alert": met >= codes.SIRS_ALERT_MIN_CRITERIA,
    })


def clamp_vitals(vitals: DataFrame) -> DataFrame:
    """Cleansed readings limited to plausible ranges; temperature rounded to 1 decimal."""
    v = _distinct(vitals, "vital_id")
    out = [F.col("vital_id"), F.col("patient_id"), utc_timestamp("timestamp").alias("timestamp")]
    for name, (lo, hi) in codes.VITAL_RANGES.items():
        if name == "temperature_f":
            expr = round_half_up(clamp(F.col(name).cast("double"), lo, hi), 1)
            out.append(expr.cast("double").alias(name))
        else:
            out.append(clamp(F.col(name), lo, hi).cast("int").alias(name))
    return v.select(*out)


PATIENT_SOURCE_COLUMNS = ["patient_id", "first_name", "last_name", "date_of_birth", "age", "gender", "race",
                          "zip_code", "city", "state", "insurance_type", "primary_care_provider", "risk_score"]


def patients_export_frame(patients: DataFrame) -> DataFrame:
    """Cleansed patients in source column order, dates as ``yyyy-MM-dd`` text."""
    p = silver_patients(patients)
    return p.select(*[F.date_format(c, "yyyy-MM-dd").alias(c) if c == "date_of_birth" else F.col(c)
                      for c in PATIENT_SOURCE_COLUMNS])
