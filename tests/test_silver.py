import datetime as dt

from carelake.operators import silver
from helpers import raw_frame


def test_strict_dates_and_patient_bands(spark):
    rows = [
        {"patient_id": f"P{i}", "date_of_birth": d, "age": a, "risk_score": r, "zip_code": "07302"}
        for i, (d, a, r) in enumerate([
            ("1990-01-05", 17, 1.5), (" 1990-01-05 ", 29, 3.0), ("2025-02-30", 30, None), ("13/07/2025", 44, 1.49),
            ("2024-1-5", 45, 2.99), ("", 59, 0.5), ("unknown", 60, 4.5), (None, 74, 1.0), ("1950-12-31", 75, 2.0),
            ("1950-12-31", None, 2.0)])
    ]
    rows.append(dict(rows[0]))  # an exact repeat counts once
    out = {r.patient_id: r for r in silver.silver_patients(raw_frame(spark, "patients", rows)).collect()}
    assert len(out) == 10
    assert out["P0"].date_of_birth == dt.date(1990, 1, 5) and out["P1"].date_of_birth == dt.date(1990, 1, 5)
    assert all(out[f"P{i}"].date_of_birth is None for i in (2, 3, 4, 5, 6, 7))
    groups = [out[f"P{i}"].age_group for i in range(10)]
    assert groups == ["18-29", "18-29", "30-44", "30-44", "45-59", "45-59", "60-74", "60-74", "75+", "75+"]
    cats = [out[f"P{i}"].risk_category for i in range(4)]
    assert cats == ["Medium", "High", "High", "Low"]
    assert out["P0"].zip_code == "07302"


def test_encounter_calendar_and_los_bands(spark):
    los = [0, 2, 3, 5, 6, 10, 11, None]
    rows = [{"encounter_id": f"E{i}", "patient_id": "P", "encounter_date": "2024-03-02" if i == 0 else "2024-03-04",
             "length_of_stay_days": v, "encounter_type": "Inpatient"} for i, v in enumerate(los)]
    rows.append({"encounter_id": "EX", "patient_id": "P", "encounter_date": "2024-03-03"})
    rows.append({"encounter_id": "EB", "patient_id": "P", "encounter_date": "bad"})
    out = {r.encounter_id: r for r in silver.silver_encounters(raw_frame(spark, "encounters", rows)).collect()}
    bands = [out[f"E{i}"].los_category for i in range(8)]
    assert bands == ["Same Day", "Short (1-2 days)", "Medium (3-5 days)", "Medium (3-5 days)", "Long (6-10 days)",
                     "Long (6-10 days)", "Extended (>10 days)", "Extended (>10 days)"]
    assert (out["E0"].day_of_week, out["E0"].is_weekend) == (7, True)   # Saturday
    assert (out["EX"].day_of_week, out["EX"].is_weekend) == (1, True)   # Sunday
    assert (out["E1"].day_of_week, out["E1"].is_weekend) == (2, False)
    assert out["E1"].encounter_month == "2024-03" and out["E1"].encounter_quarter == 1
    assert out["EB"].encounter_date is None and out["EB"].is_weekend is None and out["EB"].encounter_year is None


def test_condition_categories(spark):
    codes = ["E11.65", "I10", "I10.1", None, "N18.4", "e11.9", "J45.909"]
    rows = [{"condition_id": f"C{i}", "patient_id": "P", "condition_code": c, "condition_type": "Chronic"}
            for i, c in enumerate(codes)]
    out = {r.condition_id: r.condition_category for r in silver.silver_conditions(raw_frame(spark, "conditions", rows)).collect()}
    assert [out[f"C{i}"] for i in range(7)] == ["Diabetes", "Hypertension", "Other", "Other", "Chronic Kidney Disease",
                                                 "Other", "Asthma"]


def test_claim_ratio_and_denial(spark):
    rows = [
        {"claim_id": "A", "claim_amount": 0.0, "paid_amount": 10.0, "claim_status": "Paid"},
        {"claim_id": "B", "claim_amount": 300.0, "paid_amount": 100.0, "claim_status": "Paid on Appeal"},
        {"claim_id": "C", "claim_amount": 100.0, "paid_amount": None, "claim_status": "Denied"},
        {"claim_id": "D", "claim_amount": 100.0, "paid_amount": 150.0, "claim_status": "Paid"},
    ]
    out = {r.claim_id: r for r in silver.silver_claims(raw_frame(spark, "claims", rows)).collect()}
    assert out["A"].payment_ratio == 0.0
    assert out["B"].payment_ratio == 0.3333 and out["B"].is_denied is False
    assert out["C"].payment_ratio is None and out["C"].is_denied is True
    assert out["D"].payment_ratio == 1.5


def test_sirs_boundaries_and_nulls(spark):
    cases = [
        (100.4, 91, 21),  # boundary temperature does not count
        (96.8, 91, 21),
        (100.5, 90, 21),  # boundary heart rate does not count
        (100.5, 91, 20),  # boundary respiratory rate does not count
        (100.5, 91, 21),
        (None, 91, 21),
        (95.0, None, None),
        (None, None, None),
    ]
    rows = [{"vital_id": f"V{i}", "patient_id": "P", "encounter_id": "E", "timestamp": "2024-01-05 10:11:12",
             "temperature_f": t, "heart_rate": h, "respiratory_rate": r} for i, (t, h, r) in enumerate(cases)]
    out = {r.vital_id: r for r in silver.silver_vitals(raw_frame(spark, "vitals", rows)).collect()}
    got = [(out[f"V{i}"].sirs_criteria_met, out[f"V{i}"].sirs_alert, out[f"V{i}"].is_sirs_positive) for i in range(8)]
    assert got == [(2, True, False), (2, True, False), (2, True, False), (2, True, False), (3, True, True),
                   (2, True, None), (1, False, None), (0, False, None)]
    assert out["V0"].timestamp == dt.datetime(2024, 1, 5, 10, 11, 12)


def test_clamp_keeps_nulls_and_ranges(spark):
    rows = [{"vital_id": "V1", "heart_rate": 300, "temperature_f": 108.94, "spo2_percent": 50, "respiratory_rate": None},
            {"vital_id": "V2", "heart_rate": 0, "temperature_f": 0.0, "systolic_bp": 250, "diastolic_bp": 20},
            {"vital_id": "V3", "heart_rate": None, "temperature_f": 98.65}]
    out = {r.vital_id: r for r in silver.clamp_vitals(raw_frame(spark, "vitals", rows)).collect()}
    assert (out["V1"].heart_rate, out["V1"].temperature_f, out["V1"].spo2_percent) == (180, 106.0, 70)
    assert out["V1"].respiratory_rate is None and out["V3"].heart_rate is None
    assert (out["V2"].heart_rate, out["V2"].temperature_f, out["V2"].systolic_bp, out["V2"].diastolic_bp) == (40, 95.0, 220, 40)
    assert out["V3"].temperature_f == 98.7
