import datetime as dt

from carelake.operators import features, gold, silver
from helpers import encounter, raw_frame


def _index(spark, rows):
    return gold.readmissions(silver.silver_encounters(raw_frame(spark, "encounters", rows)))


def test_prior_utilization_window_edges(spark):
    rows = [encounter("IDX", "P1", "2025-01-01", "2025-01-03", los=2),
            encounter("A0", "P1", "2025-01-01", "2025-01-01", etype="ED", charges=1.0),       # same day: excluded
            encounter("A1", "P1", "2024-12-31", "2024-12-31", etype="ED", charges=2.0),       # 1 day back
            encounter("A365", "P1", "2024-01-02", "2024-01-02", etype="Outpatient", charges=4.0, los=0),  # 365 back
            encounter("A366", "P1", "2024-01-01", "2024-01-01", etype="Outpatient", charges=8.0),  # 366 back
            encounter("B1", "P2", "2024-12-31", "2024-12-31", etype="ED")]
    enc = silver.silver_encounters(raw_frame(spark, "encounters", rows))
    idx = gold.readmissions(enc)
    out = {r.index_encounter_id: r for r in features.prior_utilization_features(idx, enc).collect()}
    r = out["IDX"]
    assert (r.prior_encounters_12m, r.prior_ed_visits_12m, r.prior_outpatient_12m, r.prior_admissions_12m) == (2.0, 1.0, 1.0, 0.0)
    assert r.prior_total_charges_12m == 6.0 and r.prior_avg_los == 0.0


def test_point_in_time_comorbidities_and_medications(spark):
    idx = _index(spark, [encounter("S1", "P1", "2024-03-01", "2024-03-02"),
                         encounter("S2", "P1", "2024-06-01", "2024-06-02"),
                         encounter("S3", "P2", "2024-06-01", "2024-06-02")])
    cond = silver.silver_conditions(raw_frame(spark, "conditions", [
        {"condition_id": "C1", "patient_id": "P1", "condition_code": "E11.9", "condition_type": "Chronic", "date_diagnosed": "2024-01-01"},
        {"condition_id": "C2", "patient_id": "P1", "condition_code": "I50.9", "condition_type": "Chronic", "date_diagnosed": "2024-06-01"},
        {"condition_id": "C3", "patient_id": "P1", "condition_code": "J44.1", "condition_type": "Chronic", "date_diagnosed": None}]))
    pit = {r.index_encounter_id: r for r in features.comorbidity_features(idx, cond, point_in_time=True).collect()}
    assert (pit["S1"].chronic_condition_count, pit["S1"].has_diabetes, pit["S1"].has_chf) == (1.0, 1.0, 0.0)
    assert (pit["S2"].chronic_condition_count, pit["S2"].has_chf, pit["S2"].comorbidity_cluster_count) == (2.0, 1.0, 2.0)
    assert pit["S3"].chronic_condition_count == 0.0
    allrows = {r.index_encounter_id: r for r in features.comorbidity_features(idx, cond).collect()}
    assert allrows["S1"].chronic_condition_count == 3.0 and allrows["S1"].has_copd == 1.0
    meds = silver.silver_medications(raw_frame(spark, "medications", [
        {"medication_id": f"M{i}", "patient_id": "P1", "medication_name": n, "start_date": d}
        for i, (n, d) in enumerate([("metformin", "2024-01-01"), (" Metformin ", "2024-05-01"), ("lisinopril", "2024-07-01"),
                                    ("a", "2024-01-01"), ("b", "2024-01-01"), ("c", "2024-01-01"), ("d", "2024-02-01")])]))
    m = {r.index_encounter_id: r for r in features.medication_features(idx, meds, point_in_time=True).collect()}
    assert (m["S1"].unique_medication_count, m["S1"].is_polypharmacy) == (5.0, 1.0)
    allm = {r.index_encounter_id: r for r in features.medication_features(idx, meds).collect()}
    assert allm["S1"].unique_medication_count == 6.0 and m["S3"].unique_medication_count == 0.0


def test_discharge_and_demographic_spellings(spark):
    idx = _index(spark, [encounter("S1", "P1", "2024-03-01", "2024-03-02", disposition="SNF"),
                         encounter("S2", "P2", "2024-03-01", "2024-03-03", disposition="Home Health"),
                         encounter("S3", "P3", "2024-03-01", None, disposition=None)])
    d = {r.index_encounter_id: r for r in features.discharge_features(idx).collect()}
    assert (d["S1"].is_weekend_discharge, d["S1"].discharge_month, d["S1"].is_snf_discharge) == (1.0, 3.0, 1.0)
    assert d["S2"].is_home_health_discharge == 1.0 and d["S3"].discharge_month == 0.0
    pats = silver.silver_patients(raw_frame(spark, "patients", [
        {"patient_id": "P1", "gender": "M", "insurance_type": "Medicare", "age": 80, "risk_score": None},
        {"patient_id": "P2", "gender": "Male", "insurance_type": "Self-Pay", "age": 30, "risk_score": 1.0}]))
    demo = {r.index_encounter_id: r for r in features.demographic_features(idx, pats).collect()}
    assert (demo["S1"].is_male, demo["S1"].is_medicare, demo["S1"].is_high_risk, demo["S1"].risk_score) == (1.0, 1.0, 1.0, 0.0)
    assert (demo["S2"].is_male, demo["S2"].is_self_pay, demo["S2"].is_high_risk) == (1.0, 1.0, 0.0)
    assert demo["S3"].age == 0.0 and demo["S3"].is_male == 0.0
    assert dt.date(2024, 3, 2).isoweekday() == 6


def test_readings_are_shuffled_once_and_copies_count_once(spark):
    reading = {"patient_id": "p", "facility_name": "F", "department": "D"}
    rows = [reading | {"vital_id": v, "encounter_id": e, "heart_rate": h} for v, e, h in [("v1", "e1", 60), ("v1", "e1", 60), ("v2", "e1", 90), ("v3", "e2", 70)]]
    out = features.encounter_vitals(silver.silver_vitals(raw_frame(spark, "vitals", rows)))
    assert out._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert {r.encounter_id: (r.vitals_reading_count, r.avg_heart_rate) for r in out.collect()} == {"e1": (2, 75.0), "e2": (1, 70.0)}


def test_prior_utilization_cleanses_encounters_once(spark):
    raw = raw_frame(spark, "encounters", [encounter("e1", "p", "2024-01-01", "2024-01-02"), encounter("e2", "p", "2024-12-30", "2024-12-31")])
    out = features.prior_utilization(silver.silver_encounters(raw))
    assert "Union" not in out._jdf.queryExecution().executedPlan().toString()
    assert {r.encounter_id: r.prior_encounters_12m for r in out.collect()} == {"e1": 0, "e2": 1}
