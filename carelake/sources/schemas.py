"""Declared schemas of the raw sources, in file column order.

Raw dates stay strings (they are parsed strictly in the silver layer), zip codes and
``HH:MM`` times stay strings, and whole numbers are BIGINT as they land.
"""

from pyspark.sql.types import StructType

RAW_SCHEMAS_DDL = {
    "patients": (
        "patient_id STRING, first_name STRING, last_name STRING, date_of_birth STRING, age BIGINT, "
        "gender STRING, race STRING, zip_code STRING, city STRING, state STRING, "
        "insurance_type STRING, primary_care_provider STRING, risk_score DOUBLE"
    ),
    "encounters": (
        "encounter_id STRING, patient_id STRING, encounter_date STRING, encounter_time STRING, "
        "discharge_date STRING, encounter_type STRING, facility_id STRING, facility_name STRING, "
        "department STRING, primary_diagnosis_code STRING, primary_diagnosis_description STRING, "
        "attending_provider STRING, discharge_disposition STRING, length_of_stay_days BIGINT, "
        "total_charges DOUBLE"
    ),
    "conditions": (
        "condition_id STRING, patient_id STRING, encounter_id STRING, condition_code STRING, "
        "condition_description STRING, condition_type STRING, date_diagnosed STRING, status STRING"
    ),
    "medications": (
        "medication_id STRING, patient_id STRING, encounter_id STRING, medication_name STRING, "
        "medication_class STRING, dosage STRING, frequency STRING, prescriber STRING, "
        "start_date STRING, end_date STRING, status STRING"
    ),
    "vitals": (
        "vital_id STRING, patient_id STRING, encounter_id STRING, facility_name STRING, "
        "department STRING, timestamp STRING, heart_rate BIGINT, systolic_bp BIGINT, "
        "diastolic_bp BIGINT, temperature_f DOUBLE, respiratory_rate BIGINT, spo2_percent BIGINT, "
        "pain_level BIGINT"
    ),
    "clinical_notes": (
        "note_id STRING, patient_id STRING, encounter_id STRING, note_date STRING, "
        "note_type STRING, provider STRING, note_text STRING"
    ),
    "claims": (
        "claim_id STRING, patient_id STRING, encounter_id STRING, claim_date STRING, payer STRING, "
        "payer_type STRING, claim_amount DOUBLE, paid_amount DOUBLE, denied_amount DOUBLE, "
        "patient_responsibility DOUBLE, denial_reason STRING, claim_status STRING, "
        "days_to_payment BIGINT"
    ),
    "vital_messages": "msg_id BIGINT, received_at TIMESTAMP, source STRING, value STRING",
    "model_replies": "reply_id STRING, note_id STRING, task STRING, reply_text STRING",
    "agent_answers": (
        "answer_id STRING, run_id STRING, question STRING, expected_answer STRING, "
        "actual_answer STRING, expected_verdict STRING, judge_reply STRING"
    ),
    "facilities": "facility_id STRING, facility_name STRING, city STRING, state STRING, licensed_beds INT",
    "catalog_entries": "kind STRING, table_name STRING, name STRING, description STRING",
}

# The payload of one bedside-monitor message.
VITAL_EVENT_DDL = (
    "patient_id STRING, facility_name STRING, department STRING, condition STRING, "
    "timestamp STRING, heart_rate DOUBLE, systolic_bp DOUBLE, diastolic_bp DOUBLE, temperature_f DOUBLE, "
    "respiratory_rate DOUBLE, spo2_percent DOUBLE, pain_level DOUBLE, sirs_criteria_met DOUBLE, sirs_alert BOOLEAN"
)

# Structured model replies.
ENTITY_REPLY_DDL = (
    "diagnoses ARRAY<STRING>, medications ARRAY<STRING>, procedures ARRAY<STRING>, "
    "vitals_mentioned ARRAY<STRING>, allergies ARRAY<STRING>, follow_up STRING"
)
CODE_REPLY_DDL = "ARRAY<STRUCT<code: STRING, description: STRING, confidence: STRING, evidence: STRING>>"


def raw_schema(name: str) -> StructType:
    return StructType.fromDDL(RAW_SCHEMAS_DDL[name])
