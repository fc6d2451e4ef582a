import datetime as dt

import pandas as pd

from carelake.operators import gold, silver
from carelake.plans.layers import Layers
from helpers import encounter, raw_frame


def _readmits(spark, rows):
    enc = silver.silver_encounters(raw_frame(spark, "encounters", rows))
    return {r.index_encounter_id: r for r in gold.readmissions(enc).collect()}


def test_readmission_window_edges(spark):
    rows = [
        encounter("E01", "P1", "2024-01-01", "2024-01-05", los=4),
        encounter("E02", "P1", "2024-01-05", "2024-01-06", los=1),          # same day as discharge: gap 0
        encounter("E11", "P2", "2024-01-01", "2024-01-05", los=4),
        encounter("E12", "P2", "2024-01-06", "2024-01-07", los=1),          # gap 1
        encounter("E21", "P3", "2024-01-01", "2024-01-05", los=4),
        encounter("E22", "P3", "2024-02-04", "2024-02-05", los=1),          # gap 30
        encounter("E31", "P4", "2024-01-01", "2024-01-05", los=4),
        encounter("E32", "P4", "2024-02-05", "2024-02-06", los=1),          # gap 31
    ]
    r = _readmits(spark, rows)
    assert len(r) == 8
    assert not r["E01"].was_readmitted and r["E01"].readmit_encounter_id is None
    assert r["E11"].readmit_encounter_id == "E12" and r["E11"].days_to_readmission == 1
    assert r["E21"].readmit_encounter_id == "E22" and r["E21"].days_to_readmission == 30
    assert not r["E31"].was_readmitted


def test_first_return_ties_exclusions_and_chains(spark):
    rows = [
        encounter("E03", "P1", "2024-01-01", "2024-01-05", los=4),
        encounter("E05", "P1", "2024-01-10", "2024-01-11", los=1),
        encounter("E04", "P1", "2024-01-10", "2024-01-12", los=2),          # same day: lowest id wins
        encounter("E06", "P1", "2024-01-08", "2024-01-08", etype="ED"),     # an ED return is no readmission
        encounter("E10", "P2", "2024-03-01", "2024-03-02", disposition="Expired"),
        encounter("E11", "P2", "2024-03-05", "2024-03-06"),
        encounter("E20", "P3", "2024-03-01", "2024-03-02", disposition="Against Medical Advice"),
        encounter("E21", "P3", "2024-03-05", "2024-03-06", disposition=None),
        encounter("E22", "P3", "2024-03-10", "2024-03-12"),
        encounter("E30", "P4", "2024-03-01", None),                         # no discharge date: no candidates
        encounter("E31", "P4", "2024-03-05", "2024-03-06"),
    ]
    r = _readmits(spark, rows)
    assert set(r) == {"E03", "E05", "E04", "E10", "E11", "E20", "E21", "E22", "E30", "E31"}
    assert r["E03"].readmit_encounter_id == "E04" and r["E03"].readmit_date == dt.date(2024, 1, 10)
    assert not r["E10"].was_readmitted and not r["E20"].was_readmitted
    assert r["E21"].readmit_encounter_id == "E22"   # NULL disposition allowed; chain continues
    assert not r["E30"].was_readmitted


def test_readmissions_match_brute_force(spark, sf001):
    layers = Layers(spark, sf001)
    got = layers.readmissions.select("index_encounter_id", "readmit_encounter_id", "days_to_readmission").toPandas()
    enc = layers.encounters.where("encounter_type = 'Inpatient'").select(
        "encounter_id", "patient_id", "encounter_date", "discharge_date", "discharge_disposition").toPandas()
    assert got.index_encounter_id.is_unique and len(got) == len(enc)
    m = enc.merge(enc, on="patient_id", suffixes=("", "_c"))
    m = m[(m.encounter_id != m.encounter_id_c) & m.discharge_date.notna() & m.encounter_date_c.notna()]
    gap = (pd.to_datetime(m.encounter_date_c) - pd.to_datetime(m.discharge_date)).dt.days
    ok = ~m.discharge_disposition.isin(["Expired", "Against Medical Advice"])
    m = m[(gap >= 1) & (gap <= 30) & ok].assign(gap=gap)
    first = m.sort_values(["encounter_date_c", "encounter_id_c"]).groupby("encounter_id").head(1)
    want = dict(zip(first.encounter_id, first.encounter_id_c))
    have = {k: v for k, v in zip(got.index_encounter_id, got.readmit_encounter_id) if v is not None}
    assert have == want


def test_population_health_and_patient_360(spark):
    patients = raw_frame(spark, "patients", [{"patient_id": "P1", "age": 70}, {"patient_id": "P2", "age": 40}, {"patient_id": "P3", "age": 50}])
    conditions = raw_frame(spark, "conditions", [
        {"condition_id": "C1", "patient_id": "P1", "condition_code": "E11.9", "condition_type": "Chronic"},
        {"condition_id": "C2", "patient_id": "P1", "condition_code": "E11.9", "condition_type": "Chronic"},
        {"condition_id": "C3", "patient_id": "P1", "condition_code": "I10", "condition_type": "Chronic", "status": "Resolved"},
        {"condition_id": "C4", "patient_id": "P1", "condition_code": "J44.1", "condition_type": "Acute"},
        {"condition_id": "C5", "patient_id": "P9", "condition_code": "I50.9", "condition_type": "Chronic"},
    ])
    sp, sc = silver.silver_patients(patients), silver.silver_conditions(conditions)
    ph = {r.patient_id: r for r in gold.population_health(sp, sc).collect()}
    assert set(ph) == {"P1", "P2", "P3"}
    assert ph["P1"].chronic_condition_count == 3 and ph["P1"].has_diabetes and ph["P1"].has_hypertension
    assert ph["P1"].has_copd is False and ph["P1"].multimorbidity == "High (3+)"
    assert ph["P2"].chronic_condition_count == 0 and ph["P2"].has_diabetes is None and ph["P2"].multimorbidity == "None"
    enc = silver.silver_encounters(raw_frame(spark, "encounters", [
        encounter(f"E{i}", "P1", f"2024-0{i}-01", f"2024-0{i}-02", etype="ED", los=0) for i in range(1, 5)]
        + [encounter("E7", "P3", "2024-01-01", "2024-01-03", los=2), encounter("E8", "P3", "2024-02-01", "2024-02-02", los=2), encounter("E9x", "P3", "2024-03-01", "2024-03-02", los=1)]))
    claims = silver.silver_claims(raw_frame(spark, "claims", [
        {"claim_id": "K1", "patient_id": "P1", "encounter_id": "E1", "claim_amount": 100.0, "paid_amount": 50.0, "claim_status": "Denied"},
        {"claim_id": "K2", "patient_id": "P1", "encounter_id": "E2", "claim_amount": 100.0, "paid_amount": 90.0, "claim_status": "Paid"},
        {"claim_id": "K3", "patient_id": "P1", "encounter_id": "E9", "claim_amount": 100.0, "paid_amount": 90.0, "claim_status": "Paid"},
        {"claim_id": "K4", "patient_id": "P1", "encounter_id": None, "claim_amount": 100.0, "paid_amount": 90.0, "claim_status": "Paid"},
        {"claim_id": "K5", "patient_id": "P1", "encounter_id": "E7", "claim_amount": 10.0, "paid_amount": 9.0, "claim_status": "Paid"},
        {"claim_id": "K6", "patient_id": "P3", "encounter_id": "E1", "claim_amount": 10.0, "paid_amount": 9.0, "claim_status": "Paid"},
    ]))
    p360 = {r.patient_id: r for r in gold.patient_360(sp, enc, claims, gold.population_health(sp, sc)).collect()}
    assert p360["P1"].ed_visits == 4 and p360["P1"].is_high_utilizer
    assert p360["P1"].total_claims == 3 and p360["P1"].denied_claims == 1 and p360["P1"].denial_rate == 33.3
    assert p360["P2"].total_encounters is None and p360["P2"].total_claims is None and p360["P2"].denied_claims is None and p360["P2"].denial_rate == 0.0
    assert p360["P3"].avg_los == 1.7 and p360["P3"].total_claims == 1  # a claim counts for the patient it names
    assert p360["P2"].is_high_utilizer is False and p360["P2"].total_billed is None


def test_ed_utilization_is_per_year(spark):
    rows = [encounter(f"E{i}", "P1", d, d, etype="ED", los=0) for i, d in enumerate(
        ["2024-11-01", "2024-12-01", "2025-01-01", "2025-02-01"])]
    rows.append(encounter("E9", "P1", "bad", None, etype="ED"))
    enc = silver.silver_encounters(raw_frame(spark, "encounters", rows))
    pat = silver.silver_patients(raw_frame(spark, "patients", [{"patient_id": "P1"}]))
    out = sorted((r.encounter_year, r.ed_visit_count, r.is_frequent_flyer) for r in gold.ed_utilization(enc, pat).collect())
    assert out == [(2024, 2, False), (2025, 2, False)]


def test_alos_single_row_group_has_null_stddev(spark):
    rows = [encounter("E1", "P1", "2024-01-01", "2024-01-04", los=3, charges=100.005),
            encounter("E2", "P2", "2024-01-01", "2024-01-06", los=5),
            encounter("E3", "P3", "2024-01-01", "2024-01-01", los=0),
            encounter("E4", "P4", "2024-01-01", "2024-01-03", los=2, facility="F2")]
    enc = silver.silver_encounters(raw_frame(spark, "encounters", rows))
    out = {r.facility_name: r for r in gold.alos(enc).collect()}
    assert out["F1"].admission_count == 2 and out["F1"].avg_los == 4.0 and out["F1"].stddev_los == 1.4
    assert out["F2"].stddev_los is None and out["F2"].min_los == 2


def test_layers_can_read_published_silver(spark, sf0001, scratch):
    from carelake.sources.tables import save_table
    fresh = Layers(spark, sf0001)
    for name in ["patients", "encounters", "conditions", "claims"]:
        save_table(getattr(fresh, name), f"silver_{name}", path=f"{scratch}/silver_{name}")
    stored = Layers(spark, sf0001, silver_from=scratch)
    a = fresh.readmissions.orderBy("index_encounter_id").collect()
    b = stored.readmissions.orderBy("index_encounter_id").collect()
    assert a == b and len(a) > 0
    assert stored.patient_360.count() == fresh.patient_360.count()
