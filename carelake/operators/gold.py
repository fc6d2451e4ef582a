"""Gold layer: readmissions, denormalized reporting tables and per-patient rollups.

Inputs are silver DataFrames. Every rollup is aggregated before it is joined, so a join
never multiplies fact rows, and all patient-level joins share one ``patient_id`` partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import codes
from carelake.functions.exprs import count_if, money_avg, money_sum, pct_half_up, ratio_half_up, round_half_up

INDEX_COLUMNS = {
    "encounter_id": "index_encounter_id",
    "encounter_date": "index_admission_date",
    "discharge_date": "index_discharge_date",
    "primary_diagnosis_code": "index_diagnosis_code",
    "primary_diagnosis_description": "index_diagnosis",
    "facility_name": "index_facility",
    "attending_provider": "index_provider",
    "length_of_stay_days": "index_los",
    "discharge_disposition": "index_disposition",
}


def _day_number(d):
    return F.datediff(d, F.lit("1970-01-01").cast("date"))


def readmissions(encounters: DataFrame, window_days: int = codes.READMISSION_WINDOW_DAYS,
                 drop_excluded: bool = False) -> DataFrame:
    """One row per inpatient stay, flagged when another inpatient stay of the same patient
    begins 1 to ``window_days`` days after its discharge.

    The earliest such stay (then the lowest id) is the readmission. Stays that ended in death
    or against medical advice stay in the table as not readmitted unless ``drop_excluded``.

    Plan: a range join expressed as an equi-join on (patient, time bucket). Buckets are
    ``window_days`` wide, so the look-ahead of one stay touches at most two buckets and a
    patient with many stays is spread over many join keys instead of one hot key.
    """
    inpatient = encounters.where(F.col("encounter_type") == "Inpatient")
    index = inpatient.select("patient_id", *[F.col(k).alias(v) for k, v in INDEX_COLUMNS.items()])
    if drop_excluded:
        index = index.where(~F.coalesce(
            F.col("index_disposition").isin(codes.READMISSION_EXCLUDED_DISPOSITIONS), F.lit(False)))
    lo = _day_number(F.col("index_discharge_date")) + 1
    hi = _day_number(F.col("index_discharge_date")) + window_days
    eligible = ~F.coalesce(F.col("index_disposition").isin(codes.READMISSION_EXCLUDED_DISPOSITIONS), F.lit(False))
    probes = index.select(
        F.col("patient_id").alias("probe_patient"),
        F.col("index_encounter_id").alias("probe_id"),
        lo.alias("lo"), hi.alias("hi"),
        F.explode(F.when(eligible & F.col("index_discharge_date").isNotNull(),
                         F.sequence(F.floor(lo / window_days), F.floor(hi / window_days)))).alias("bucket"),
    )
    candidates = inpatient.where(F.col("encounter_date").isNotNull()).select(
        F.col("patient_id").alias("cand_patient"),
        F.col("encounter_id").alias("cand_id"),
        F.col("encounter_date").alias("cand_date"),
        _day_number(F.col("encounter_date")).alias("cand_day"),
    ).withColumn("cand_bucket", F.floor(F.col("cand_day") / window_days))
    matches = probes.join(
        candidates,
        (F.col("probe_patient") == F.col("cand_patient"))
        & (F.col("bucket") == F.col("cand_bucket"))
        & F.col("cand_day").between(F.col("lo"), F.col("hi"))
        & (F.col("cand_id") != F.col("probe_id")),
        "inner",
    ).groupBy("probe_id").agg(F.min(F.struct("cand_date", "cand_id")).alias("first"))
    joined = index.join(matches, index["index_encounter_id"] == matches["probe_id"], "left")
    readmit_id = F.col("first.cand_id")
    return joined.select(
        "patient_id", *INDEX_COLUMNS.values(),
        readmit_id.alias("readmit_encounter_id"),
        F.col("first.cand_date").alias("readmit_date"),
        readmit_id.isNotNull().alias("was_readmitted"),
        F.datediff(F.col("first.cand_date"), F.col("index_discharge_date")).cast("int").alias("days_to_readmission"),
    )


def encounter_summary(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """Each encounter with the patient's demographics (NULL when the patient is unknown)."""
    demo = patients.select("patient_id", "age", "age_group", "gender", "race", "insurance_type", "risk_category")
    cols = [c for c in encounters.columns if c != "encounter_time"]
    return encounters.select(*cols).join(demo, "patient_id", "left").select(
        *cols, "age", "age_group", "gender", "race", "insurance_type", "risk_category")


def financial(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Each claim with its encounter's type, place, diagnosis and month."""
    enc = encounters.select(
        F.col("encounter_id").alias("_enc_id"), "encounter_type", "facility_name", "department",
        "primary_diagnosis_description", "encounter_month", "encounter_year")
    return claims.join(enc, claims["encounter_id"] == enc["_enc_id"], "left").drop("_enc_id")


def population_health(patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per patient: chronic row count, five disease flags (NULL without chronic rows) and a
    multimorbidity band."""
    chronic = conditions.where(F.col("condition_type") == "Chronic").groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("chronic_condition_count"),
        *[F.bool_or(F.col("condition_category") == cat).alias(flag) for flag, cat, _ in codes.CHRONIC_FLAGS],
    )
    n = F.coalesce(F.col("chronic_condition_count"), F.lit(0)).cast("long")
    return patients.select("patient_id").join(chronic, "patient_id", "left").select(
        "patient_id", n.alias("chronic_condition_count"),
        *[F.col(flag) for flag, _, _ in codes.CHRONIC_FLAGS],
        F.when(n >= 3, "High (3+)").when(n >= 1, "Moderate (1-2)").otherwise("None").alias("multimorbidity"),
    )


def encounter_rollup(encounters: DataFrame) -> DataFrame:
    t = F.col("encounter_type")
    return encounters.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        count_if(t == "Inpatient").alias("inpatient_visits"),
        count_if(t == "ED").alias("ed_visits"),
        count_if(t == "Outpatient").alias("outpatient_visits"),
        ratio_half_up(F.sum("length_of_stay_days"), F.count("length_of_stay_days"), 1).alias("avg_los"),
        money_sum("total_charges").alias("total_charges"),
        F.min("encounter_date").alias("first_encounter_date"),
        F.max("encounter_date").alias("last_encounter_date"),
    )


def claim_rollup(claims: DataFrame, encounters: DataFrame) -> DataFrame:
    """Claims by the patient they name, of those that bill a known encounter."""
    billed = claims.join(encounters.select("encounter_id"), "encounter_id", "left_semi")
    return billed.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("total_claims"),
        count_if(F.col("claim_status") == "Denied").alias("denied_claims"),
        money_sum("claim_amount").alias("total_billed"),
        money_sum("paid_amount").alias("total_paid"),
    )


def patient_360(patients: DataFrame, encounters: DataFrame, claims: DataFrame,
                pop_health: DataFrame) -> DataFrame:
    """One wide row per patient: demographics, encounter and claim rollups, chronic burden
    and the all-time high-utilizer flag (4+ ED visits or 3+ inpatient stays)."""
    enc = encounter_rollup(encounters)
    clm = claim_rollup(claims, encounters)
    base = patients.select("patient_id", "first_name", "last_name", "age", "gender", "insurance_type",
                           "risk_score", "risk_category")
    j = base.join(enc, "patient_id", "left").join(clm, "patient_id", "left").join(pop_health, "patient_id", "left")
    return j.select(
        "patient_id", "first_name", "last_name", "age", "gender", "insurance_type", "risk_score",
        "risk_category", "total_encounters", "inpatient_visits", "ed_visits", "outpatient_visits",
        "avg_los", "total_charges", "first_encounter_date", "last_encounter_date",
        "total_claims", "denied_claims", "total_billed", "total_paid",
        F.coalesce(pct_half_up("denied_claims", "total_claims", 1), F.lit(0.0)).alias("denial_rate"),
        "chronic_condition_count", *[flag for flag, _, _ in codes.CHRONIC_FLAGS], "multimorbidity",
        F.coalesce((F.col("ed_visits") >= 4) | (F.col("inpatient_visits") >= 3), F.lit(False)).alias("is_high_utilizer"),
    )


def high_utilizers(patient_360_df: DataFrame) -> DataFrame:
    return patient_360_df.where(F.col("is_high_utilizer")).select(
        "patient_id", "first_name", "last_name", "age", "insurance_type", "total_encounters",
        "ed_visits", "inpatient_visits", "total_charges")


def facility_summary(encounters: DataFrame, readmits: DataFrame) -> DataFrame:
    """Per facility volumes, inpatient stay length, charges, patients and readmission rate."""
    t = F.col("encounter_type")
    vol = encounters.groupBy("facility_name").agg(
        F.count(F.lit(1)).alias("total_encounters"),
        count_if(t == "Inpatient").alias("inpatient_encounters"),
        count_if(t == "ED").alias("ed_encounters"),
        F.sum(F.when(t == "Inpatient", F.col("length_of_stay_days"))).alias("_los_sum"),
        F.count(F.when(t == "Inpatient", F.col("length_of_stay_days"))).alias("_los_n"),
        money_sum("total_charges").alias("total_charges"),
        F.countDistinct("patient_id").alias("unique_patients"),
    )
    rd = readmits.groupBy(F.col("index_facility")).agg(
        F.count(F.lit(1)).alias("index_admissions"),
        count_if(F.col("was_readmitted")).alias("readmissions_count"),
    )
    j = vol.join(rd, vol["facility_name"].eqNullSafe(rd["index_facility"]), "left")
    return j.select(
        "facility_name", "total_encounters", "inpatient_encounters", "ed_encounters",
        ratio_half_up("_los_sum", "_los_n", 2).alias("avg_inpatient_los"),
        "total_charges", "unique_patients", "index_admissions", "readmissions_count",
        pct_half_up("readmissions_count", "index_admissions", 2).alias("readmission_rate_pct"),
    )


def ed_utilization(encounters: DataFrame, patients: DataFrame) -> DataFrame:
    """ED visits per patient and calendar year with the per-year frequent-flyer flag."""
    ed = encounters.where((F.col("encounter_type") == "ED") & F.col("encounter_date").isNotNull())
    per_year = ed.groupBy("patient_id", F.year("encounter_date").alias("encounter_year")).agg(
        F.count(F.lit(1)).alias("ed_visit_count"),
        F.countDistinct("facility_name").alias("facilities_visited"),
        money_sum("total_charges").alias("total_ed_charges"),
    )
    demo = patients.select("patient_id", "first_name", "last_name", "age", "insurance_type", "risk_score")
    return per_year.join(demo, "patient_id", "left").select(
        "patient_id", F.col("encounter_year").cast("int"), "ed_visit_count", "facilities_visited",
        "total_ed_charges", (F.col("ed_visit_count") >= 4).alias("is_frequent_flyer"),
        "first_name", "last_name", "age", "insurance_type", "risk_score",
    )


def alos(encounters: DataFrame) -> DataFrame:
    """Length of stay by diagnosis and facility over inpatient stays of at least one day."""
    stays = encounters.where((F.col("encounter_type") == "Inpatient") & (F.col("length_of_stay_days") > 0))
    g = stays.groupBy("primary_diagnosis_code", "primary_diagnosis_description", "facility_name").agg(
        F.count(F.lit(1)).alias("admission_count"),
        F.sum("length_of_stay_days").alias("_los_sum"),
        F.stddev_samp("length_of_stay_days").alias("_los_sd"),
        F.min("length_of_stay_days").alias("min_los"),
        F.max("length_of_stay_days").alias("max_los"),
        money_avg("total_charges", 2).alias("_charges"),
    )
    return g.select(
        "primary_diagnosis_code", "primary_diagnosis_description", "facility_name", "admission_count",
        ratio_half_up("_los_sum", "admission_count", 1).alias("avg_los"),
        round_half_up("_los_sd", 1).alias("stddev_los"),
        F.col("min_los").cast("int"), F.col("max_los").cast("int"),
        F.col("_charges").alias("avg_charges"),
    )


def chronic_conditions(pop_health: DataFrame, patients: DataFrame) -> DataFrame:
    """One row per patient and true chronic flag (a single unpivot rather than five scans)."""
    present = [(flag, name) for flag, _, name in codes.CHRONIC_FLAGS if flag in pop_health.columns]
    pairs = F.array(*[F.struct(F.lit(name).alias("condition_name"), F.col(flag).alias("flag")) for flag, name in present])
    rows = pop_health.select("patient_id", F.explode(pairs).alias("p")).where(F.col("p.flag"))
    demo = patients.select("patient_id", "age", "gender", "insurance_type")
    return rows.select("patient_id", F.col("p.condition_name").alias("condition_name")).join(
        demo, "patient_id", "left")
