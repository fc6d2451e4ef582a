"""Readmission features: one row per index stay, every feature a DOUBLE, missing as 0.

Patient-level features are aggregated per patient and encounter-level features per
encounter before being joined to the index stays, so no join fans out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import codes
from carelake.functions.exprs import count_if, flag, floor_div, money_sum

DEMOGRAPHIC = ["age", "risk_score", "is_male", "is_medicare", "is_medicaid", "is_self_pay", "is_high_risk"]
COMORBIDITY = ["chronic_condition_count"] + [f for f, _ in codes.COMORBIDITY_FLAGS] + ["comorbidity_cluster_count"]
PRIOR = ["prior_encounters_12m", "prior_admissions_12m", "prior_ed_visits_12m", "prior_outpatient_12m",
         "prior_total_charges_12m", "prior_avg_los"]
VITALS = ["vitals_reading_count", "sirs_positive_count", "avg_heart_rate", "avg_temperature", "avg_respiratory_rate",
          "avg_spo2", "max_pain_level", "max_heart_rate", "min_spo2", "index_los"]
CLAIM = ["claim_total_amount", "avg_payment_ratio", "denied_claims_count", "avg_days_to_payment"]
DISCHARGE = ["is_weekend_discharge", "discharge_month", "discharge_quarter", "is_snf_discharge", "is_home_health_discharge"]
MEDICATION = ["unique_medication_count", "is_polypharmacy"]
FEATURES = DEMOGRAPHIC + COMORBIDITY + PRIOR + VITALS + CLAIM + DISCHARGE + MEDICATION


def _filled(cols: list[str]) -> list[Column]:
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in cols]


def _ids(index: DataFrame) -> DataFrame:
    return index.select("index_encounter_id", "patient_id")


def patient_demographics(patients: DataFrame) -> DataFrame:
    return patients.select(
        "patient_id", F.col("age").cast("double").alias("age"), "risk_score",
        flag(F.col("gender").isin(codes.MALE_CODES)).alias("is_male"),
        flag(F.col("insurance_type") == "Medicare").alias("is_medicare"),
        flag(F.col("insurance_type") == "Medicaid").alias("is_medicaid"),
        flag(F.col("insurance_type") == "Self-Pay").alias("is_self_pay"),
        flag(F.col("risk_category") == "High").alias("is_high_risk"))


def demographic_features(index: DataFrame, patients: DataFrame) -> DataFrame:
    j = _ids(index).join(patient_demographics(patients), "patient_id", "left")
    return j.select("index_encounter_id", "patient_id", *_filled(DEMOGRAPHIC))


def patient_comorbidities(conditions: DataFrame) -> DataFrame:
    chronic = conditions.where(F.col("condition_type") == "Chronic")
    g = chronic.groupBy("patient_id").agg(
        F.count(F.lit(1)).cast("double").alias("chronic_condition_count"),
        *[F.max(flag(F.col("condition_category") == cat)).alias(name) for name, cat in codes.COMORBIDITY_FLAGS])
    cluster = sum((F.col(c) for c in codes.CLUSTER_FLAGS[1:]), F.col(codes.CLUSTER_FLAGS[0]))
    return g.withColumn("comorbidity_cluster_count", cluster)


def _as_of(index: DataFrame, on: str, events: DataFrame, sums: list[str], maxes: list[str]) -> DataFrame:
    """Running totals of dated patient events up to the date ``on`` of each stay.

    Events (``patient_id``, ``_date`` and value columns) and stays are unioned and ordered by
    date within the patient, events first on a tie, so each stay row sees every event dated
    on or before its own date. One sort per patient, no stay-by-event pairs.
    """
    stays = index.where(F.col(on).isNotNull()).select(
        "patient_id", "index_encounter_id", F.col(on).alias("_date"), F.lit(1).alias("_kind"),
        *[F.lit(0.0).alias(c) for c in sums + maxes])
    ev = events.where(F.col("_date").isNotNull()).select(
        "patient_id", F.lit(None).cast("string").alias("index_encounter_id"), "_date", F.lit(0).alias("_kind"),
        *[F.col(c).cast("double").alias(c) for c in sums + maxes])
    w = (Window.partitionBy("patient_id").orderBy("_date", "_kind")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rolled = stays.unionByName(ev).select(
        "index_encounter_id", "_kind", *[F.sum(c).over(w).alias(c) for c in sums], *[F.max(c).over(w).alias(c) for c in maxes])
    return rolled.where(F.col("_kind") == 1).drop("_kind")


def comorbidity_features(index: DataFrame, conditions: DataFrame, point_in_time: bool = False,
                         on: str = "index_admission_date") -> DataFrame:
    """Chronic-condition features per index stay. By default all of the patient's chronic
    rows count; with ``point_in_time`` only those diagnosed up to the date ``on``
    (so a model never sees a diagnosis made after the stay it predicts for)."""
    if not point_in_time:
        j = _ids(index).join(patient_comorbidities(conditions), "patient_id", "left")
        return j.select("index_encounter_id", "patient_id", *_filled(COMORBIDITY))
    flags = [name for name, _ in codes.COMORBIDITY_FLAGS]
    chronic = conditions.where(F.col("condition_type") == "Chronic").select(
        "patient_id", F.col("date_diagnosed").alias("_date"), F.lit(1.0).alias("chronic_condition_count"),
        *[flag(F.col("condition_category") == cat).alias(name) for name, cat in codes.COMORBIDITY_FLAGS])
    rolled = _as_of(index, on, chronic, ["chronic_condition_count"], flags)
    cluster = sum((F.col(c) for c in codes.CLUSTER_FLAGS[1:]), F.col(codes.CLUSTER_FLAGS[0]))
    j = _ids(index).join(rolled.withColumn("comorbidity_cluster_count", cluster), "index_encounter_id", "left")
    return j.select("index_encounter_id", "patient_id", *_filled(COMORBIDITY))


def prior_utilization(encounters: DataFrame, days: int = 365) -> DataFrame:
    """Per encounter: activity of the same patient 1 to ``days`` days before its date.

    A range window over each patient's encounters does this without pairing rows. The
    window is partitioned by (patient, ``days``-wide bucket) and every encounter is also
    copied into the following bucket as context, so each frame is complete while a patient
    with a long history is split over many tasks.
    """
    dated = encounters.where(F.col("encounter_date").isNotNull()).select(
        "encounter_id", "patient_id", "encounter_type", "total_charges", "length_of_stay_days",
        F.datediff("encounter_date", F.lit("1970-01-01").cast("date")).alias("_day"))
    rows = dated.withColumn("_later", F.explode(F.array(F.lit(0), F.lit(1)))).withColumns({
        "_bucket": floor_div(F.col("_day").cast("long"), F.lit(days)) + F.col("_later"), "_primary": F.col("_later") == 0})
    w = Window.partitionBy("patient_id", "_bucket").orderBy("_day").rangeBetween(-days, -1)
    t = F.col("encounter_type")
    out = rows.select(
        "encounter_id", "_primary",
        F.count(F.lit(1)).over(w).alias("prior_encounters_12m"),
        F.sum(F.when(t == "Inpatient", 1).otherwise(0)).over(w).alias("prior_admissions_12m"),
        F.sum(F.when(t == "ED", 1).otherwise(0)).over(w).alias("prior_ed_visits_12m"),
        F.sum(F.when(t == "Outpatient", 1).otherwise(0)).over(w).alias("prior_outpatient_12m"),
        F.sum(F.col("total_charges").cast("decimal(18,2)")).over(w).cast("double").alias("prior_total_charges_12m"),
        F.avg("length_of_stay_days").over(w).alias("prior_avg_los"))
    return out.where("_primary").drop("_primary")


def prior_utilization_features(index: DataFrame, encounters: DataFrame, days: int = 365) -> DataFrame:
    prior = prior_utilization(encounters.where(
        F.col("patient_id").isNotNull()), days).withColumnRenamed("encounter_id", "index_encounter_id")
    j = _ids(index).join(prior, "index_encounter_id", "left")
    return j.select("index_encounter_id", "patient_id", *_filled(PRIOR))


def encounter_vitals(vitals: DataFrame) -> DataFrame:
    """Per encounter reading aggregates; partial aggregation keeps a hot encounter cheap."""
    return vitals.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("vitals_reading_count"),
        count_if(F.col("is_sirs_positive")).alias("sirs_positive_count"),
        F.avg("heart_rate").alias("avg_heart_rate"), F.avg("temperature_f").alias("avg_temperature"),
        F.avg("respiratory_rate").alias("avg_respiratory_rate"), F.avg("spo2_percent").alias("avg_spo2"),
        F.max("pain_level").alias("max_pain_level"), F.max("heart_rate").alias("max_heart_rate"),
        F.min("spo2_percent").alias("min_spo2"))


def vitals_features(index: DataFrame, vitals: DataFrame) -> DataFrame:
    agg = encounter_vitals(vitals).withColumnRenamed("encounter_id", "index_encounter_id")
    j = index.select("index_encounter_id", "patient_id", "index_los").join(agg, "index_encounter_id", "left")
    return j.select("index_encounter_id", "patient_id", *_filled(VITALS))


def encounter_claims(claims: DataFrame) -> DataFrame:
    return claims.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
        money_sum("claim_amount").alias("claim_total_amount"), F.avg("payment_ratio").alias("avg_payment_ratio"),
        count_if(F.col("is_denied")).alias("denied_claims_count"), F.avg("days_to_payment").alias("avg_days_to_payment"))


def claim_features(index: DataFrame, claims: DataFrame) -> DataFrame:
    agg = encounter_claims(claims).withColumnRenamed("encounter_id", "index_encounter_id")
    j = _ids(index).join(agg, "index_encounter_id", "left")
    return j.select("index_encounter_id", "patient_id", *_filled(CLAIM))


def discharge_columns() -> list[Column]:
    d = F.col("index_discharge_date")
    disp = F.col("index_disposition")
    return [
        flag(F.dayofweek(d).isin(1, 7)).alias("is_weekend_discharge"),
        F.month(d).alias("discharge_month"), F.quarter(d).alias("discharge_quarter"),
        flag(disp.isin(codes.SNF_DISPOSITIONS)).alias("is_snf_discharge"),
        flag(disp.isin(codes.HOME_HEALTH_DISPOSITIONS)).alias("is_home_health_discharge"),
    ]


def discharge_features(index: DataFrame) -> DataFrame:
    j = index.select("index_encounter_id", "patient_id", *discharge_columns())
    return j.select("index_encounter_id", "patient_id", *_filled(DISCHARGE))


def patient_medications(medications: DataFrame) -> DataFrame:
    names = medications.select("patient_id", F.lower(F.trim("medication_name")).alias("_name"))
    g = names.groupBy("patient_id").agg(F.countDistinct("_name").cast("double").alias("unique_medication_count"))
    return g.withColumn("is_polypharmacy", flag(F.col("unique_medication_count") >= 5))


def medication_features(index: DataFrame, medications: DataFrame, point_in_time: bool = False,
                        on: str = "index_admission_date") -> DataFrame:
    """Medication burden per index stay; with ``point_in_time`` only drugs first started up to the
    date ``on`` count."""
    if not point_in_time:
        j = _ids(index).join(patient_medications(medications), "patient_id", "left")
        return j.select("index_encounter_id", "patient_id", *_filled(MEDICATION))
    first = medications.groupBy("patient_id", F.lower(F.trim("medication_name")).alias("_name")).agg(
        F.min("start_date").alias("_date")).withColumn("unique_medication_count", F.lit(1.0))
    rolled = _as_of(index, on, first, ["unique_medication_count"], [])
    rolled = rolled.withColumn("is_polypharmacy", flag(F.col("unique_medication_count") >= 5))
    j = _ids(index).join(rolled, "index_encounter_id", "left")
    return j.select("index_encounter_id", "patient_id", *_filled(MEDICATION))


def readmission_training(index: DataFrame, patients: DataFrame, conditions: DataFrame, encounters: DataFrame,
                         vitals: DataFrame, claims: DataFrame, medications: DataFrame) -> DataFrame:
    """The 44-feature training table with ``label`` (1 when readmitted) and both ids.

    Patient-level aggregates join on ``patient_id`` and encounter-level ones on the index
    encounter id; each joined side holds at most one row per key.
    """
    base = index.select("index_encounter_id", "patient_id", "index_los", "was_readmitted", *discharge_columns())
    by_patient = (base.join(patient_demographics(patients), "patient_id", "left")
                  .join(patient_comorbidities(conditions), "patient_id", "left")
                  .join(patient_medications(medications), "patient_id", "left"))
    prior = prior_utilization(encounters.where(F.col("patient_id").isNotNull())).withColumnRenamed("encounter_id", "index_encounter_id")
    vit = encounter_vitals(vitals).withColumnRenamed("encounter_id", "index_encounter_id")
    clm = encounter_claims(claims).withColumnRenamed("encounter_id", "index_encounter_id")
    j = (by_patient.join(prior, "index_encounter_id", "left").join(vit, "index_encounter_id", "left")
         .join(clm, "index_encounter_id", "left"))
    return j.select(*_filled(FEATURES), F.when(F.col("was_readmitted"), 1).otherwise(0).cast("int").alias("label"),
                    "index_encounter_id", "patient_id")


def known_at_discharge(index: DataFrame, patients: DataFrame, conditions: DataFrame, encounters: DataFrame,
                       vitals: DataFrame, claims: DataFrame, medications: DataFrame) -> DataFrame:
    """The columns of :func:`readmission_training` from what was on record when each stay ended.

    Records count up to the day of discharge; undated ones are missing. Of a claim only its amount is known by then: whether and
    when it is paid shows later. Patient columns count as known. Stays need a discharge date.
    """
    on = "index_discharge_date"
    index = index.where(F.col(on).isNotNull())
    ends = index.select(F.col("index_encounter_id").alias("encounter_id"), on)
    readings = vitals.join(ends, "encounter_id").where(F.to_date("timestamp") <= F.col(on))
    billed = claims.join(ends, "encounter_id").where(F.col("claim_date") <= F.col(on)).withColumns(
        {"payment_ratio": F.lit(None).cast("double"), "is_denied": F.lit(False), "days_to_payment": F.lit(None).cast("int")})
    out = index.select("index_encounter_id", "patient_id", F.when(F.col("was_readmitted"), 1).otherwise(0).cast("int").alias("label"), on)
    for part in (demographic_features(index, patients), comorbidity_features(index, conditions, True, on), prior_utilization_features(index, encounters),
                 vitals_features(index, readings), claim_features(index, billed), discharge_features(index), medication_features(index, medications, True, on)):
        out = out.join(part.drop("patient_id"), "index_encounter_id")
    return out


def class_balance(training: DataFrame) -> DataFrame:
    """Rows and share per label."""
    g = training.groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
    return g.withColumn("_all", training.agg(F.count(F.lit(1))).scalar()).select(
        "label", "rows", (F.col("rows") / F.col("_all")).alias("share"))


def _ladder(x: Column, steps: list[tuple[float, int]], strict: bool = False) -> Column:
    expr = None
    for bound, pts in steps:
        cond = (x > bound) if strict else (x >= bound)
        expr = F.when(cond, pts) if expr is None else expr.when(cond, pts)
    return expr.otherwise(0)


def rule_based_risk(index: DataFrame, patients: DataFrame, conditions: DataFrame) -> DataFrame:
    """Additive readmission scorecard in points, capped; score = points / 100."""
    chronic = conditions.where(F.col("condition_type") == "Chronic").groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.max(F.when(F.col("condition_code") == code, pts).otherwise(0)).alias(f"_c{i}")
          for i, (code, pts) in enumerate(codes.SCORE_CHRONIC_CODES)])
    pts = patients.select("patient_id", "age", "risk_score", "insurance_type")
    j = index.select("index_encounter_id", "patient_id", "index_diagnosis_code", "index_los", "index_disposition",
                     "was_readmitted").join(pts, "patient_id", "left").join(chronic, "patient_id", "left")
    disposition = None
    for value, p in codes.SCORE_DISPOSITION:
        cond = F.col("index_disposition") == value
        disposition = F.when(cond, p) if disposition is None else disposition.when(cond, p)
    insurance = None
    for value, p in codes.SCORE_INSURANCE:
        cond = F.col("insurance_type") == value
        insurance = F.when(cond, p) if insurance is None else insurance.when(cond, p)
    terms = [
        F.lit(codes.SCORE_BASE),
        _ladder(F.col("age"), codes.SCORE_AGE),
        _ladder(F.coalesce(F.col("_n"), F.lit(0)), codes.SCORE_CHRONIC_COUNT),
        *[F.coalesce(F.col(f"_c{i}"), F.lit(0)) for i in range(len(codes.SCORE_CHRONIC_CODES))],
        F.when(F.col("index_diagnosis_code").isin(codes.SCORE_INDEX_DIAGNOSES), codes.SCORE_INDEX_DIAGNOSIS_POINTS).otherwise(0),
        _ladder(F.col("index_los"), codes.SCORE_LOS),
        disposition.otherwise(0),
        _ladder(F.col("risk_score"), codes.SCORE_RISK, strict=True),
        insurance.otherwise(0),
    ]
    total = sum(terms[1:], terms[0])
    points = F.least(total, F.lit(codes.SCORE_CAP)).cast("int")
    return j.select("index_encounter_id", "patient_id", points.alias("risk_points"),
                    (points / 100.0).alias("readmission_risk_score"),
                    F.when(F.col("was_readmitted"), 1).otherwise(0).cast("int").alias("actual_readmission"))


def risk_tier(score: Column) -> Column:
    """Tiers closed on the right: [0, 0.2] Low, (0.2, 0.5] Medium, (0.5, 1] High."""
    expr = None
    for bound, tier in codes.RISK_TIERS:
        expr = F.when(score <= bound, tier) if expr is None else expr.when(score <= bound, tier)
    return expr
