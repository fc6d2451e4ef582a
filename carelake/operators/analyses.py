"""Operational analyses: trends, scorecards, cohorts, outliers, occupancy and episodes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.exprs import count_if, money_avg, money_sum, pct_half_up, safe_div
from carelake.functions.ranking import competition_rank, running_totals


def readmission_drivers(readmits: DataFrame, k: int = 5) -> DataFrame:
    """Top index diagnoses by readmissions at the facility with the highest readmission rate."""
    fac = readmits.groupBy("index_facility").agg(
        safe_div(count_if(F.col("was_readmitted")), F.count(F.lit(1))).alias("_rate"))
    worst = fac.orderBy(F.desc_nulls_last("_rate"), F.asc_nulls_last("index_facility")).limit(1)
    at = readmits.join(worst.select("index_facility"), "index_facility", "left_semi")
    g = at.groupBy("index_facility", "index_diagnosis_code", "index_diagnosis").agg(
        count_if(F.col("was_readmitted")).alias("readmissions"), F.count(F.lit(1)).alias("index_stays"))
    return g.orderBy(F.desc("readmissions"), F.desc("index_stays"), F.asc_nulls_last("index_diagnosis_code"),
                     F.asc_nulls_last("index_diagnosis")).limit(k).select(
        F.col("index_facility").alias("facility"), "index_diagnosis_code", "index_diagnosis", "readmissions", "index_stays")


def ed_readmission_correlation(readmits: DataFrame, encounters: DataFrame) -> DataFrame:
    """Pearson correlation between a patient's all-time ED visits and readmission of a stay."""
    ed = encounters.where(F.col("encounter_type") == "ED").groupBy("patient_id").agg(F.count(F.lit(1)).alias("_ed"))
    pairs = readmits.join(ed, "patient_id", "left").select(
        F.coalesce(F.col("_ed"), F.lit(0)).cast("double").alias("x"),
        F.when(F.col("was_readmitted"), 1.0).otherwise(0.0).alias("y"))
    g = pairs.agg(
        F.count(F.lit(1)).alias("stays"),
        F.corr("x", "y").alias("_r"), F.stddev_pop("x").alias("_sx"), F.stddev_pop("y").alias("_sy"),
        F.avg(F.when(F.col("x") >= 1, F.col("y"))).alias("readmission_rate_with_ed"),
        F.avg(F.when(F.col("x") == 0, F.col("y"))).alias("readmission_rate_without_ed"),
    )
    r = F.when((F.col("_sx") > 0) & (F.col("_sy") > 0), F.col("_r"))
    return g.select("stays", r.alias("correlation"), "readmission_rate_with_ed", "readmission_rate_without_ed")


def exact_quantiles(df: DataFrame, value: str, probs: list[float]) -> DataFrame:
    """Exact linearly interpolated quantiles (position 1 + p(n - 1)) as one row ``q_<i>``.

    Computed from running counts over the value histogram, so no task holds all values.
    """
    hist = df.where(F.col(value).isNotNull()).groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    run = running_totals(hist, value, ["_n"])
    j = run.withColumn("_total", hist.agg(F.sum("_n")).scalar())
    aggs = []
    for i, p in enumerate(probs):
        pos = F.lit(1.0) + F.lit(p) * (F.col("_total") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        aggs += [F.min(F.when(F.col("run__n") >= lo, F.col(value))).alias(f"_lo{i}"),
                 F.min(F.when(F.col("run__n") >= hi, F.col(value))).alias(f"_hi{i}"),
                 F.first(pos - lo).alias(f"_fr{i}")]
    g = j.agg(*aggs)
    return g.select(*[(F.col(f"_lo{i}") + F.col(f"_fr{i}") * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q_{i}")
                      for i in range(len(probs))])


def charge_outliers(patient_360_df: DataFrame) -> DataFrame:
    """Patients whose total charges exceed Q3 + 1.5 IQR, ranked by charges."""
    from carelake.session import materialize
    vals = materialize(patient_360_df.where(F.col("total_charges").isNotNull()).select("patient_id", "total_charges"))
    q = exact_quantiles(vals, "total_charges", [0.25, 0.75])
    fence = q.select(F.col("q_1") + 1.5 * (F.col("q_1") - F.col("q_0"))).scalar()
    out = vals.withColumn("fence", fence).where(F.col("total_charges") > F.col("fence"))
    ranked = competition_rank(out, "total_charges", descending=True, name="charge_rank")
    return ranked.select("patient_id", "total_charges", "fence", "charge_rank")


def diagnosis_resource_use(encounters: DataFrame) -> DataFrame:
    """Diagnoses ranked by inpatient bed-days and by charges, with LOS against the mean."""
    inp = encounters.where(F.col("encounter_type") == "Inpatient")
    g = inp.groupBy("primary_diagnosis_code", "primary_diagnosis_description").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("length_of_stay_days").cast("long").alias("bed_days"),
        money_sum("total_charges").alias("total_charges"),
        F.avg("length_of_stay_days").alias("avg_los"),
    )
    from carelake.session import materialize
    overall = inp.agg(F.avg("length_of_stay_days")).scalar()
    g = materialize(g.withColumn("los_vs_mean", F.col("avg_los") - overall))
    g = competition_rank(g, "bed_days", name="bed_days_rank")
    g = competition_rank(g, "total_charges", name="charges_rank")
    return g.select("primary_diagnosis_code", "primary_diagnosis_description", "stays", "bed_days", "total_charges",
                    "avg_los", "los_vs_mean", "bed_days_rank", "charges_rank")


def frequent_flyer_diagnoses(encounters: DataFrame, ed_util: DataFrame, k: int = 10) -> DataFrame:
    """Most common diagnoses of ED visits made by frequent flyers in that year."""
    ff = ed_util.where(F.col("is_frequent_flyer")).select("patient_id", "encounter_year")
    ed = encounters.where((F.col("encounter_type") == "ED") & F.col("encounter_date").isNotNull())
    visits = ed.join(ff, ["patient_id", "encounter_year"], "left_semi")
    return visits.groupBy("primary_diagnosis_description").agg(F.count(F.lit(1)).alias("visit_count")).orderBy(
        F.desc("visit_count"), F.asc_nulls_last("primary_diagnosis_description")).limit(k)


def payment_velocity(claims: DataFrame) -> DataFrame:
    """Mean days to payment per payer over paid claims."""
    paid = claims.where(F.col("claim_status").isin("Paid", "Paid on Appeal"))
    return paid.groupBy("payer").agg(F.count(F.lit(1)).alias("paid_claims"),
                                     F.avg("days_to_payment").alias("avg_days_to_payment"))


def bed_occupancy(encounters: DataFrame, facilities: DataFrame) -> DataFrame:
    """Occupied inpatient beds per facility and day against licensed beds.

    ``facilities`` is a fixed lookup list (one row per facility), so it is broadcast.
    """
    stays = encounters.where((F.col("encounter_type") == "Inpatient") & F.col("encounter_date").isNotNull()
                             & (F.col("length_of_stay_days") >= 1))
    days = stays.select("facility_id", F.explode(F.sequence(
        F.col("encounter_date"), F.date_add(F.col("encounter_date"), F.col("length_of_stay_days") - 1))).alias("day"))
    occ = days.groupBy("facility_id", "day").agg(F.count(F.lit(1)).alias("occupied_beds"))
    beds = F.broadcast(facilities.select("facility_id", "licensed_beds").dropDuplicates(["facility_id"]))
    return occ.join(beds, "facility_id", "left").select(
        "facility_id", "day", "occupied_beds", F.col("licensed_beds").cast("int"),
        pct_half_up("occupied_beds", "licensed_beds", 2).alias("occupancy_pct"))


def _months(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def monthly_kpi_trend(summary: DataFrame, readmits: DataFrame, financial_df: DataFrame, last_months: int = 12) -> DataFrame:
    """Readmission rate, LOS, revenue and collection rate for each of the latest months."""
    latest = summary.where(F.col("encounter_month").isNotNull()).agg(
        F.to_date(F.max("encounter_month"), "yyyy-MM").alias("_m"))
    cal = latest.select(_months(F.add_months("_m", -(last_months - 1)), F.col("_m")).alias("_d")).select(
        F.date_format("_d", "yyyy-MM").alias("month"))
    r = readmits.groupBy(F.date_format("index_admission_date", "yyyy-MM").alias("month")).agg(
        safe_div(count_if(F.col("was_readmitted")), F.count(F.lit(1))).alias("readmission_rate"))
    los = summary.groupBy(F.col("encounter_month").alias("month")).agg(F.avg(F.when(
        (F.col("encounter_type") == "Inpatient") & (F.col("length_of_stay_days") > 0), F.col("length_of_stay_days"))).alias("avg_length_of_stay"))
    fin = financial_df.groupBy(F.col("encounter_month").alias("month")).agg(
        money_sum("paid_amount").alias("_rev"), money_sum("claim_amount").alias("_billed"))
    j = cal.join(r, "month", "left").join(los, "month", "left").join(fin, "month", "left")
    return j.select("month", "readmission_rate", "avg_length_of_stay",
                    F.coalesce(F.col("_rev"), F.lit(0.0)).alias("revenue"),
                    safe_div("_rev", "_billed").alias("collection_rate"))


def period_over_period(encounters: DataFrame, readmits: DataFrame) -> DataFrame:
    """Quarterly readmission rate against a year earlier; ED growth against the prior quarter."""
    def qidx(d: Column) -> Column:
        return F.year(d) * 4 + F.quarter(d) - 1
    dated = encounters.where(F.col("encounter_date").isNotNull())
    bounds = dated.agg(F.min(qidx(F.col("encounter_date"))).alias("_a"), F.max(qidx(F.col("encounter_date"))).alias("_b"))
    cal = bounds.select(F.explode(F.sequence("_a", "_b")).alias("q"))
    rate = readmits.where(F.col("index_admission_date").isNotNull()).groupBy(qidx(F.col("index_admission_date")).alias("q")).agg(
        safe_div(count_if(F.col("was_readmitted")), F.count(F.lit(1))).alias("readmission_rate"))
    ed = dated.where(F.col("encounter_type") == "ED").groupBy(qidx(F.col("encounter_date")).alias("q")).agg(
        F.count(F.lit(1)).alias("_ed"))
    base = cal.join(rate, "q", "left").join(ed, "q", "left").select(
        "q", "readmission_rate", F.coalesce(F.col("_ed"), F.lit(0)).cast("long").alias("ed_visits"))
    prior_year = base.select((F.col("q") + 4).alias("q"), F.col("readmission_rate").alias("prior_year_rate"))
    prior_q = base.select((F.col("q") + 1).alias("q"), F.col("ed_visits").alias("prior_quarter_ed_visits"))
    j = base.join(prior_year, "q", "left").join(prior_q, "q", "left")
    growth = F.when(F.col("prior_quarter_ed_visits") > 0, (F.col("ed_visits") - F.col("prior_quarter_ed_visits")) * 100.0
                    / F.col("prior_quarter_ed_visits"))
    return j.select(F.floor(F.col("q") / 4).cast("int").alias("year"), (F.col("q") % 4 + 1).cast("int").alias("quarter"),
                    "readmission_rate", "prior_year_rate", "ed_visits", "prior_quarter_ed_visits",
                    growth.alias("ed_growth_pct"))


def rolling_admissions(encounters: DataFrame, months: int = 3) -> DataFrame:
    """Rolling mean of monthly inpatient admissions over a complete calendar of months."""
    dated = encounters.where(F.col("encounter_date").isNotNull())
    bounds = dated.agg(F.min(F.trunc("encounter_date", "month")).alias("_a"), F.max(F.trunc("encounter_date", "month")).alias("_b"))
    cal = bounds.select(_months(F.col("_a"), F.col("_b")).alias("_d")).select(F.date_format("_d", "yyyy-MM").alias("month"))
    inp = dated.where(F.col("encounter_type") == "Inpatient").groupBy(F.col("encounter_month").alias("month")).agg(
        F.count(F.lit(1)).alias("_n"))
    j = cal.join(inp, "month", "left").select("month", F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("inpatient_admissions"))
    # The calendar holds one row per month of the range, so this window is small.
    w = Window.orderBy("month").rowsBetween(-(months - 1), 0)
    return j.select("month", "inpatient_admissions", F.avg("inpatient_admissions").over(w).alias("rolling_3m_avg"))


def segment_share(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Counts and shares: insurance mix, claim status mix, high-risk share per insurance."""
    def shares(df: DataFrame, by: str, label: str) -> DataFrame:
        g = df.groupBy(F.col(by).alias("segment")).agg(F.count(F.lit(1)).alias("count"))
        j = g.withColumn("_all", df.agg(F.count(F.lit(1))).scalar())
        return j.select(F.lit(label).alias("segmentation"), "segment", "count",
                        pct_half_up("count", "_all", 1).alias("share_pct"))
    high = patients.groupBy(F.col("insurance_type").alias("segment")).agg(
        count_if(F.col("risk_category") == "High").alias("count"), F.count(F.lit(1)).alias("_n"))
    high = high.select(F.lit("high_risk_by_insurance").alias("segmentation"), "segment", "count",
                       pct_half_up("count", "_n", 1).alias("share_pct"))
    return shares(patients, "insurance_type", "insurance_mix").unionByName(
        shares(claims, "claim_status", "claim_status")).unionByName(high)


def facility_scorecard(encounters: DataFrame, readmits: DataFrame, financial_df: DataFrame,
                       benchmark_pct: float = 15.0) -> DataFrame:
    """Per facility readmission rate, LOS, ED volume, denial rate and charges, ranked."""
    t = F.col("encounter_type")
    enc = encounters.groupBy("facility_name").agg(
        F.avg(F.when((t == "Inpatient") & (F.col("length_of_stay_days") > 0), F.col("length_of_stay_days"))).alias("avg_los"),
        count_if(t == "ED").alias("ed_visits"), money_sum("total_charges").alias("total_charges"))
    rd = readmits.groupBy(F.col("index_facility").alias("_f")).agg(
        safe_div(count_if(F.col("was_readmitted")) * 100, F.count(F.lit(1))).alias("readmission_rate_pct"))
    dn = financial_df.groupBy(F.col("facility_name").alias("_g")).agg(
        safe_div(count_if(F.col("claim_status") == "Denied") * 100, F.count(F.lit(1))).alias("denial_rate_pct"))
    j = enc.join(rd, enc["facility_name"].eqNullSafe(rd["_f"]), "left").join(dn, enc["facility_name"].eqNullSafe(dn["_g"]), "left")
    # One row per facility: a small table, ranked in one window.
    w = Window.orderBy(F.asc_nulls_last("readmission_rate_pct"))
    return j.select("facility_name", "readmission_rate_pct", "avg_los", "ed_visits", "denial_rate_pct", "total_charges",
                    F.rank().over(w).cast("int").alias("rank"),
                    (F.col("readmission_rate_pct") > benchmark_pct).alias("above_benchmark"))


def provider_scorecard(encounters: DataFrame, patients: DataFrame, readmits: DataFrame) -> DataFrame:
    """Per attending provider: patients, mean patient risk, readmission rate, LOS, charges."""
    enc = encounters.groupBy("attending_provider").agg(
        F.countDistinct("patient_id").alias("patients"),
        F.avg(F.when(F.col("encounter_type") == "Inpatient", F.col("length_of_stay_days"))).alias("avg_los"),
        money_avg("total_charges").alias("avg_charges"))
    pairs = encounters.select("attending_provider", "patient_id").dropDuplicates()
    risk = pairs.join(patients.select("patient_id", "risk_score"), "patient_id", "inner").groupBy(
        "attending_provider").agg(F.avg("risk_score").alias("avg_risk_score"))
    rd = readmits.groupBy(F.col("index_provider").alias("_p")).agg(
        safe_div(count_if(F.col("was_readmitted")) * 100, F.count(F.lit(1))).alias("readmission_rate_pct"))
    j = enc.join(risk, enc["attending_provider"].eqNullSafe(risk["attending_provider"]), "left").drop(risk["attending_provider"])
    j = j.join(rd, j["attending_provider"].eqNullSafe(rd["_p"]), "left")
    return j.select("attending_provider", "patients", "avg_risk_score", "readmission_rate_pct", "avg_los", "avg_charges")


def cohorts() -> list[tuple[str, Column]]:
    """Cohort labels and their membership conditions over flag columns _dm, _hf and _cc."""
    return [
        ("diabetes", F.col("_dm")),
        ("multimorbidity_3plus", F.col("_cc") >= 3),
        ("risk_low", F.col("risk_category") == "Low"),
        ("risk_medium", F.col("risk_category") == "Medium"),
        ("risk_high", F.col("risk_category") == "High"),
        ("diabetes_and_heart_failure", F.col("_dm") & F.col("_hf")),
        ("neither_diabetes_nor_heart_failure", ~F.col("_dm") & ~F.col("_hf")),
    ]


def cohort_outcomes(readmits: DataFrame, pop_health: DataFrame, patients: DataFrame, encounters: DataFrame) -> DataFrame:
    """Readmission rate, LOS and charges of index stays per clinical cohort."""
    ph = pop_health.select("patient_id", F.coalesce(F.col("has_diabetes"), F.lit(False)).alias("_dm"),
                           F.coalesce(F.col("has_heart_failure"), F.lit(False)).alias("_hf"),
                           F.coalesce(F.col("chronic_condition_count"), F.lit(0)).alias("_cc"))
    charges = encounters.select(F.col("encounter_id").alias("index_encounter_id"), "total_charges")
    j = (readmits.join(ph, "patient_id", "left").join(patients.select("patient_id", "risk_category"), "patient_id", "left")
         .join(charges, "index_encounter_id", "left")
         .withColumns({"_dm": F.coalesce("_dm", F.lit(False)), "_hf": F.coalesce("_hf", F.lit(False)),
                       "_cc": F.coalesce("_cc", F.lit(0))}))
    labels = F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in cohorts()]), lambda x: x.isNotNull())
    rows = j.select(F.explode(labels).alias("cohort"), "was_readmitted", "index_los", "total_charges")
    g = rows.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("index_stays"),
        safe_div(count_if(F.col("was_readmitted")) * 100, F.count(F.lit(1))).alias("readmission_rate_pct"),
        F.avg("index_los").alias("avg_los"), money_avg("total_charges").alias("avg_charges"))
    return g


def readmission_episodes(readmits: DataFrame) -> DataFrame:
    """Group inpatient stays linked by successive readmissions into episodes.

    Every stay links to at most one later stay (its first readmission), so each episode is
    a tree that ends in one last stay. Pointer jumping finds that stay for every member in
    O(log length) join rounds; each round is checkpointed to the shared checkpoint folder so
    lineage stays short and a lost executor recomputes one round only.
    """
    from carelake.session import checkpoint_root
    spark = readmits.sparkSession
    checkpoint_root(spark)
    # A readmission starts after its index discharge, so with consistent dates every link
    # moves forward in admission time and the links form trees. A link that would not (a
    # discharge recorded before its admission) is left out, so no cycle can stall the jumps.
    links = readmits.where(F.col("readmit_encounter_id").isNotNull()
                           & ~(F.col("readmit_date") <= F.col("index_admission_date"))).select(
        F.col("index_encounter_id").alias("node"), F.col("readmit_encounter_id").alias("ptr"))
    targets = links.select(F.col("ptr").alias("node")).join(links.select("node"), "node", "left_anti").distinct()
    ptr = links.unionByName(targets.select("node", F.col("node").alias("ptr"))).checkpoint()
    while True:
        nxt = ptr.alias("a").join(ptr.alias("b"), F.col("a.ptr") == F.col("b.node"), "left").select(
            F.col("a.node").alias("node"), F.coalesce(F.col("b.ptr"), F.col("a.ptr")).alias("ptr"),
            (F.col("b.ptr").isNotNull() & (F.col("b.ptr") != F.col("a.ptr"))).alias("_moved")).checkpoint()
        moved = nxt.where("_moved").limit(1).count()
        ptr = nxt.drop("_moved")
        if moved == 0:
            break
    dates = readmits.select(F.col("index_encounter_id").alias("node"), F.col("index_admission_date").alias("_d"))
    members = ptr.join(dates, "node", "left")
    w = Window.partitionBy("ptr")
    order = Window.partitionBy("ptr").orderBy(F.asc_nulls_last("_d"), "node")
    first = F.min(F.struct(F.col("_d").isNull().alias("_nd"), F.col("_d"), F.col("node"))).over(w)
    return members.select(
        F.col("node").alias("encounter_id"), first["node"].alias("episode_id"),
        F.count(F.lit(1)).over(w).alias("episode_size"), F.row_number().over(order).cast("int").alias("position"))


def denial_reasons(claims: DataFrame) -> DataFrame:
    """Denied claims per denial reason and payer type: count, billed amount and share of the
    payer type's denials (percent, 1 decimal)."""
    denied = claims.where(F.col("claim_status") == "Denied")
    g = denied.groupBy("payer_type", "denial_reason").agg(
        F.count(F.lit(1)).alias("denied_claims"), money_sum("claim_amount").alias("denied_billed"))
    per_type = denied.groupBy(F.col("payer_type").alias("_pt")).agg(F.count(F.lit(1)).alias("_n"))
    j = g.join(per_type, g["payer_type"].eqNullSafe(per_type["_pt"]), "left")
    return j.select("payer_type", "denial_reason", "denied_claims", "denied_billed",
                    pct_half_up("denied_claims", "_n", 1).alias("share_of_payer_denials_pct"))


def sensor_glitches(vitals_df: DataFrame) -> DataFrame:
    """Readings per facility and department, and how many carry a value outside its
    plausible range (a likely sensor glitch), per measure and in total."""
    from carelake.functions import codes
    out = []
    flags = []
    for name, (lo, hi) in codes.VITAL_RANGES.items():
        x = F.col(name)
        bad = x.isNotNull() & ((x < lo) | (x > hi))
        flags.append(bad)
        out.append(count_if(bad).alias(f"{name}_glitches"))
    anybad = flags[0]
    for f in flags[1:]:
        anybad = anybad | f
    g = vitals_df.groupBy("facility_name", "department").agg(
        F.count(F.lit(1)).alias("readings"), *out, count_if(anybad).alias("readings_with_glitch"))
    return g.withColumn("glitch_pct", pct_half_up("readings_with_glitch", "readings", 2))


def scorecard_calibration(scores: DataFrame, bins: int = 10) -> DataFrame:
    """Observed readmission rate against the mean scorecard risk, per risk band of width
    1 / ``bins`` (band 1 is [0, 0.1) for ten bins; the top band includes 1)."""
    band = F.least(F.floor(F.col("readmission_risk_score") * bins), F.lit(bins - 1)).cast("int") + 1
    g = scores.groupBy(band.alias("risk_band")).agg(
        F.count(F.lit(1)).alias("stays"), F.sum("risk_points").alias("_pts"),
        F.sum("actual_readmission").cast("long").alias("readmissions"))
    return g.select("risk_band", "stays", (F.col("_pts") / (F.col("stays") * 100.0)).alias("mean_predicted"),
                    (F.col("readmissions") / F.col("stays")).alias("observed_rate"), "readmissions")


def revenue_leakage(encounters: DataFrame, claims: DataFrame) -> DataFrame:
    """Where money is lost between charges and payments, per facility, department and payer, with care that was never billed.

    A claim belongs to the encounter that it names. Claims are summed per encounter and payer before the join, so
    those without an encounter, or of one encounter, come as a few rows however many there are.
    """
    def amount(name: str, total: str) -> Column:
        return F.coalesce(F.sum(F.col(name).cast("decimal(18,2)")), F.lit(0)).cast("decimal(38,2)").alias(total)

    billed = claims.groupBy("encounter_id", "payer").agg(
        F.count("*").alias("claims"), amount("claim_amount", "billed"), amount("denied_amount", "denied"),
        amount("patient_responsibility", "patient_share"), amount("paid_amount", "paid"))
    places = encounters.select("encounter_id", "facility_name", "department", F.coalesce("total_charges", F.lit(0.0)).cast("decimal(18,2)").alias("charges"))
    both = places.join(billed, "encounter_id", "full")
    unbilled = F.col("claims").isNull()
    sums = ["billed", "denied", "patient_share", "paid"]
    total = both.groupBy("facility_name", "department", "payer").agg(
        F.coalesce(F.sum("claims"), F.lit(0)).alias("claims"), *[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c) for c in sums],
        count_if(unbilled).alias("unbilled_encounters"), F.coalesce(F.sum(F.when(unbilled, F.col("charges"))), F.lit(0)).alias("unbilled_charges"))
    unexplained = F.col("billed") - F.col("denied") - F.col("patient_share") - F.col("paid")
    return total.select("facility_name", "department", "payer", "claims", *[F.col(c).cast("double").alias(c) for c in sums],
                        unexplained.cast("double").alias("unexplained"), "unbilled_encounters", F.col("unbilled_charges").cast("double").alias("unbilled_charges"))


def excess_readmissions(readmits: DataFrame, patients: DataFrame) -> DataFrame:
    """Readmissions of each facility and diagnosis against those expected for its patients' ages and risks.

    A stay is expected to be readmitted as often as all stays with its diagnosis, age group and risk category. Only
    counts per facility and such a group are compared, so a frequent diagnosis needs no large task.
    """
    stratum = ["index_diagnosis_code", "age_group", "risk_category"]
    counts = readmits.join(patients.select("patient_id", "age_group", "risk_category"), "patient_id", "left").groupBy("index_facility", *stratum).agg(
        F.count("*").alias("stays"), count_if(F.col("was_readmitted")).alias("readmissions"))
    everywhere = Window.partitionBy(*stratum)
    expected = F.col("stays") * F.sum("readmissions").over(everywhere) / F.sum("stays").over(everywhere)
    return counts.withColumn("expected", expected).groupBy("index_facility", "index_diagnosis_code").agg(
        F.sum("stays").alias("stays"), F.sum("readmissions").alias("readmissions"), F.sum("expected").alias("expected_readmissions")).withColumn(
        "excess_ratio", safe_div("readmissions", "expected_readmissions"))
