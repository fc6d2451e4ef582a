"""Grouped counts, rates and top-k reports over the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import codes
from carelake.functions.exprs import count_if, money_sum, pct_half_up, ratio_half_up


def value_counts(df: DataFrame, *cols: str, name: str = "count") -> DataFrame:
    """Frequencies of each combination of ``cols`` that occurs."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(name))


def patient_mix_counts(patients: DataFrame) -> DataFrame:
    return value_counts(patients, "age_group", "risk_category", name="patient_count")


def readmission_overview(readmits: DataFrame) -> DataFrame:
    """Index stays, readmitted stays and their percentage (0 when there are no stays)."""
    return readmits.agg(
        F.count(F.lit(1)).alias("index_stays"),
        count_if(F.col("was_readmitted")).alias("readmitted_stays"),
    ).select(
        "index_stays", "readmitted_stays",
        F.coalesce(pct_half_up("readmitted_stays", "index_stays", 1), F.lit(0.0)).alias("readmission_rate_pct"),
    )


def readmission_by_diagnosis(readmits: DataFrame, min_stays: int = 5, k: int = 15) -> DataFrame:
    """Diagnoses with the highest readmission rate among those with ``min_stays`` stays."""
    g = readmits.groupBy("index_diagnosis_code", "index_diagnosis").agg(
        F.count(F.lit(1)).alias("total_admissions"),
        count_if(F.col("was_readmitted")).alias("readmissions"),
    ).where(F.col("total_admissions") >= min_stays)
    return g.select(
        "index_diagnosis_code", "index_diagnosis", "total_admissions", "readmissions",
        pct_half_up("readmissions", "total_admissions", 1).alias("readmission_rate_pct"),
    ).orderBy(F.desc("readmission_rate_pct"), F.desc("total_admissions"),
              F.asc_nulls_last("index_diagnosis_code"), F.asc_nulls_last("index_diagnosis")).limit(k)


def alos_by_diagnosis(alos_df: DataFrame, min_admissions: int = 3, k: int = 10) -> DataFrame:
    """Unweighted mean of the per-facility rounded means, per diagnosis."""
    g = alos_df.groupBy("primary_diagnosis_code", "primary_diagnosis_description").agg(
        F.sum("admission_count").alias("total_admissions"),
        F.sum(F.round(F.col("avg_los") * 10).cast("long")).alias("_tenths"),
        F.count("avg_los").alias("_n"),
    ).where(F.col("total_admissions") >= min_admissions)
    return g.select(
        "primary_diagnosis_code", "primary_diagnosis_description", F.col("total_admissions").cast("long"),
        ratio_half_up("_tenths", F.col("_n") * 10, 1).alias("avg_los"),
    ).orderBy(F.desc("avg_los"), F.asc_nulls_last("primary_diagnosis_code"),
              F.asc_nulls_last("primary_diagnosis_description")).limit(k)


def monthly_volume(encounters: DataFrame) -> DataFrame:
    t = F.col("encounter_type")
    return encounters.groupBy("encounter_month").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        count_if(t == "ED").alias("ed_visits"),
        count_if(t == "Inpatient").alias("inpatient_admissions"),
        count_if(t == "Outpatient").alias("outpatient_visits"),
    )


def payer_denials(financial_df: DataFrame) -> DataFrame:
    """Per payer denial rate and collections (ratio of sums), highest denial rate first."""
    g = financial_df.groupBy("payer").agg(
        F.count(F.lit(1)).alias("total_claims"),
        count_if(F.col("claim_status") == "Denied").alias("denied_claims"),
        money_sum("claim_amount").alias("total_billed"),
        money_sum("paid_amount").alias("total_collected"),
    )
    return g.select(
        "payer", "total_claims", "denied_claims",
        pct_half_up("denied_claims", "total_claims", 2).alias("denial_rate_pct"),
        "total_billed", "total_collected",
        F.round(F.try_divide(F.col("total_collected") * 100, F.col("total_billed")), 2).alias("collection_rate_pct"),
    ).orderBy(F.desc("denial_rate_pct"), F.asc_nulls_last("payer"))


def condition_prevalence(pop_health: DataFrame) -> DataFrame:
    """Count and percent of all patients for each of the five chronic flags, in one pass."""
    aggs = [count_if(F.col(flag)).alias(flag) for flag, _, _ in codes.CHRONIC_FLAGS]
    totals = pop_health.agg(F.count(F.lit(1)).alias("_patients"), *aggs)
    pairs = F.array(*[F.struct(F.lit(name).alias("condition"), F.col(flag).alias("patient_count"))
                      for flag, _, name in codes.CHRONIC_FLAGS])
    rows = totals.select("_patients", F.explode(pairs).alias("p"))
    return rows.select(
        F.col("p.condition").alias("condition"), F.col("p.patient_count").alias("patient_count"),
        pct_half_up("p.patient_count", "_patients", 1).alias("prevalence_pct"),
    )


def patient_condition_list(conditions: DataFrame) -> DataFrame:
    """Per patient: condition rows and the sorted distinct descriptions joined by '; '."""
    return conditions.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("condition_count"),
        F.array_join(F.array_sort(F.collect_set("condition_description")), "; ").alias("conditions"),
    )


def chronic_condition_ranking(chronic: DataFrame) -> DataFrame:
    return value_counts(chronic, "condition_name", name="patient_count").orderBy(
        F.desc("patient_count"), "condition_name")


def top_diagnoses(encounters: DataFrame, k: int = 10) -> DataFrame:
    return value_counts(encounters, "primary_diagnosis_description", name="encounter_count").orderBy(
        F.desc("encounter_count"), F.asc_nulls_last("primary_diagnosis_description")).limit(k)


def sample_notes(notes: DataFrame, note_type: str = "Discharge Summary", n: int = 5,
                 preview_chars: int = 200) -> DataFrame:
    """The ``n`` notes of a type with the smallest ids, with a text preview."""
    return notes.where(F.col("note_type") == note_type).orderBy("note_id").limit(n).select(
        "note_id", "patient_id", "note_type",
        F.substring("note_text", 1, preview_chars).alias("preview"),
    )
