SELECT table_name, column_name, distinct_values, bytes,
       coalesce(CASE WHEN total > 0 THEN ((bytes * 20000 + total) // (2 * total)) / 100.0 END, 0.0) AS share_pct
FROM (SELECT *, sum(bytes) OVER (PARTITION BY table_name) AS total FROM (
    SELECT 'patients' AS table_name, 'patient_id' AS column_name, count(DISTINCT patient_id) AS distinct_values, (coalesce(sum(strlen(patient_id)), 0))::BIGINT AS bytes FROM patients
    UNION ALL
    SELECT 'patients' AS table_name, 'first_name' AS column_name, count(DISTINCT first_name) AS distinct_values, (coalesce(sum(strlen(first_name)), 0))::BIGINT AS bytes FROM patients
    UNION ALL
    SELECT 'patients' AS table_name, 'last_name' AS column_name, count(DISTINCT last_name) AS distinct_values, (coalesce(sum(strlen(last_name)), 0))::BIGINT AS bytes FROM patients
    UNION ALL
    SELECT 'patients' AS table_name, 'date_of_birth' AS column_name, count(DISTINCT date_of_birth) AS distinct_values, (coalesce(sum(strlen(date_of_birth)), 0))::BIGINT AS bytes FROM patients
    UNION ALL
    SELECT 'patients' AS table_name, 'age' AS column_name, count(DISTINCT age) AS distinct_values, (count(age) * 8)::BIGINT AS bytes FROM patients
    UNION ALL
    SELECT 'patients' AS table_name, 'gender' AS column_name, count(DISTINCT gender) AS distinct_values, (coalesce(sum(strlen(gender)), 0))::BIGINT AS bytes FROM patients
    UNION ALL
    SELECT 'patients' AS table_name, 'race' AS column_name, count(DISTINCT race) AS distinct_values, (coalesce(sum(strlen(race)), 0))::BIGINT AS bytes FROM patients
    UNION ALL
    SELECT 'patients' AS table_name, 'zip_code' AS column_name, count(DISTINCT zip_code) AS distinct_values, (coalesce(sum(strlen(zip_code)), 0))::BIGINT AS bytes FROM patients
    UNION ALL
    SELECT 'patients' AS table_name, 'city' AS column_name, count(DISTINCT city) AS distinct_values, (coalesce(sum(strlen(city)), 0))::BIGINT AS bytes FROM patients
    UNION ALL
    SELECT 'patients' AS table_name, 'state' AS column_name, count(DISTINCT state) AS distinct_values, (coalesce(sum(strlen(state)), 0))::BIGINT AS bytes FROM patients
    UNION ALL
    SELECT 'patients' AS table_name, 'insurance_type' AS column_name, count(DISTINCT insurance_type) AS distinct_values, (coalesce(sum(strlen(insurance_type)), 0))::BIGINT AS bytes FROM patients
    UNION ALL
    SELECT 'patients' AS table_name, 'primary_care_provider' AS column_name, count(DISTINCT primary_care_provider) AS distinct_values, (coalesce(sum(strlen(primary_care_provider)), 0))::BIGINT AS bytes FROM patients
    UNION ALL
    SELECT 'patients' AS table_name, 'risk_score' AS column_name, count(DISTINCT risk_score) AS distinct_values, (count(risk_score) * 8)::BIGINT AS bytes FROM patients
    UNION ALL
    SELECT 'encounters' AS table_name, 'encounter_id' AS column_name, count(DISTINCT encounter_id) AS distinct_values, (coalesce(sum(strlen(encounter_id)), 0))::BIGINT AS bytes FROM encounters
    UNION ALL
    SELECT 'encounters' AS table_name, 'patient_id' AS column_name, count(DISTINCT patient_id) AS distinct_values, (coalesce(sum(strlen(patient_id)), 0))::BIGINT AS bytes FROM encounters
    UNION ALL
    SELECT 'encounters' AS table_name, 'encounter_date' AS column_name, count(DISTINCT encounter_date) AS distinct_values, (coalesce(sum(strlen(encounter_date)), 0))::BIGINT AS bytes FROM encounters
    UNION ALL
    SELECT 'encounters' AS table_name, 'encounter_time' AS column_name, count(DISTINCT encounter_time) AS distinct_values, (coalesce(sum(strlen(encounter_time)), 0))::BIGINT AS bytes FROM encounters
    UNION ALL
    SELECT 'encounters' AS table_name, 'discharge_date' AS column_name, count(DISTINCT discharge_date) AS distinct_values, (coalesce(sum(strlen(discharge_date)), 0))::BIGINT AS bytes FROM encounters
    UNION ALL
    SELECT 'encounters' AS table_name, 'encounter_type' AS column_name, count(DISTINCT encounter_type) AS distinct_values, (coalesce(sum(strlen(encounter_type)), 0))::BIGINT AS bytes FROM encounters
    UNION ALL
    SELECT 'encounters' AS table_name, 'facility_id' AS column_name, count(DISTINCT facility_id) AS distinct_values, (coalesce(sum(strlen(facility_id)), 0))::BIGINT AS bytes FROM encounters
    UNION ALL
    SELECT 'encounters' AS table_name, 'facility_name' AS column_name, count(DISTINCT facility_name) AS distinct_values, (coalesce(sum(strlen(facility_name)), 0))::BIGINT AS bytes FROM encounters
    UNION ALL
    SELECT 'encounters' AS table_name, 'department' AS column_name, count(DISTINCT department) AS distinct_values, (coalesce(sum(strlen(department)), 0))::BIGINT AS bytes FROM encounters
    UNION ALL
    SELECT 'encounters' AS table_name, 'primary_diagnosis_code' AS column_name, count(DISTINCT primary_diagnosis_code) AS distinct_values, (coalesce(sum(strlen(primary_diagnosis_code)), 0))::BIGINT AS bytes FROM encounters
    UNION ALL
    SELECT 'encounters' AS table_name, 'primary_diagnosis_description' AS column_name, count(DISTINCT primary_diagnosis_description) AS distinct_values, (coalesce(sum(strlen(primary_diagnosis_description)), 0))::BIGINT AS bytes FROM encounters
    UNION ALL
    SELECT 'encounters' AS table_name, 'attending_provider' AS column_name, count(DISTINCT attending_provider) AS distinct_values, (coalesce(sum(strlen(attending_provider)), 0))::BIGINT AS bytes FROM encounters
    UNION ALL
    SELECT 'encounters' AS table_name, 'discharge_disposition' AS column_name, count(DISTINCT discharge_disposition) AS distinct_values, (coalesce(sum(strlen(discharge_disposition)), 0))::BIGINT AS bytes FROM encounters
    UNION ALL
    SELECT 'encounters' AS table_name, 'length_of_stay_days' AS column_name, count(DISTINCT length_of_stay_days) AS distinct_values, (count(length_of_stay_days) * 8)::BIGINT AS bytes FROM encounters
    UNION ALL
    SELECT 'encounters' AS table_name, 'total_charges' AS column_name, count(DISTINCT total_charges) AS distinct_values, (count(total_charges) * 8)::BIGINT AS bytes FROM encounters
    UNION ALL
    SELECT 'conditions' AS table_name, 'condition_id' AS column_name, count(DISTINCT condition_id) AS distinct_values, (coalesce(sum(strlen(condition_id)), 0))::BIGINT AS bytes FROM conditions
    UNION ALL
    SELECT 'conditions' AS table_name, 'patient_id' AS column_name, count(DISTINCT patient_id) AS distinct_values, (coalesce(sum(strlen(patient_id)), 0))::BIGINT AS bytes FROM conditions
    UNION ALL
    SELECT 'conditions' AS table_name, 'encounter_id' AS column_name, count(DISTINCT encounter_id) AS distinct_values, (coalesce(sum(strlen(encounter_id)), 0))::BIGINT AS bytes FROM conditions
    UNION ALL
    SELECT 'conditions' AS table_name, 'condition_code' AS column_name, count(DISTINCT condition_code) AS distinct_values, (coalesce(sum(strlen(condition_code)), 0))::BIGINT AS bytes FROM conditions
    UNION ALL
    SELECT 'conditions' AS table_name, 'condition_description' AS column_name, count(DISTINCT condition_description) AS distinct_values, (coalesce(sum(strlen(condition_description)), 0))::BIGINT AS bytes FROM conditions
    UNION ALL
    SELECT 'conditions' AS table_name, 'condition_type' AS column_name, count(DISTINCT condition_type) AS distinct_values, (coalesce(sum(strlen(condition_type)), 0))::BIGINT AS bytes FROM conditions
    UNION ALL
    SELECT 'conditions' AS table_name, 'date_diagnosed' AS column_name, count(DISTINCT date_diagnosed) AS distinct_values, (coalesce(sum(strlen(date_diagnosed)), 0))::BIGINT AS bytes FROM conditions
    UNION ALL
    SELECT 'conditions' AS table_name, 'status' AS column_name, count(DISTINCT status) AS distinct_values, (coalesce(sum(strlen(status)), 0))::BIGINT AS bytes FROM conditions
    UNION ALL
    SELECT 'medications' AS table_name, 'medication_id' AS column_name, count(DISTINCT medication_id) AS distinct_values, (coalesce(sum(strlen(medication_id)), 0))::BIGINT AS bytes FROM medications
    UNION ALL
    SELECT 'medications' AS table_name, 'patient_id' AS column_name, count(DISTINCT patient_id) AS distinct_values, (coalesce(sum(strlen(patient_id)), 0))::BIGINT AS bytes FROM medications
    UNION ALL
    SELECT 'medications' AS table_name, 'encounter_id' AS column_name, count(DISTINCT encounter_id) AS distinct_values, (coalesce(sum(strlen(encounter_id)), 0))::BIGINT AS bytes FROM medications
    UNION ALL
    SELECT 'medications' AS table_name, 'medication_name' AS column_name, count(DISTINCT medication_name) AS distinct_values, (coalesce(sum(strlen(medication_name)), 0))::BIGINT AS bytes FROM medications
    UNION ALL
    SELECT 'medications' AS table_name, 'medication_class' AS column_name, count(DISTINCT medication_class) AS distinct_values, (coalesce(sum(strlen(medication_class)), 0))::BIGINT AS bytes FROM medications
    UNION ALL
    SELECT 'medications' AS table_name, 'dosage' AS column_name, count(DISTINCT dosage) AS distinct_values, (coalesce(sum(strlen(dosage)), 0))::BIGINT AS bytes FROM medications
    UNION ALL
    SELECT 'medications' AS table_name, 'frequency' AS column_name, count(DISTINCT frequency) AS distinct_values, (coalesce(sum(strlen(frequency)), 0))::BIGINT AS bytes FROM medications
    UNION ALL
    SELECT 'medications' AS table_name, 'prescriber' AS column_name, count(DISTINCT prescriber) AS distinct_values, (coalesce(sum(strlen(prescriber)), 0))::BIGINT AS bytes FROM medications
    UNION ALL
    SELECT 'medications' AS table_name, 'start_date' AS column_name, count(DISTINCT start_date) AS distinct_values, (coalesce(sum(strlen(start_date)), 0))::BIGINT AS bytes FROM medications
    UNION ALL
    SELECT 'medications' AS table_name, 'end_date' AS column_name, count(DISTINCT end_date) AS distinct_values, (coalesce(sum(strlen(end_date)), 0))::BIGINT AS bytes FROM medications
    UNION ALL
    SELECT 'medications' AS table_name, 'status' AS column_name, count(DISTINCT status) AS distinct_values, (coalesce(sum(strlen(status)), 0))::BIGINT AS bytes FROM medications
    UNION ALL
    SELECT 'vitals' AS table_name, 'vital_id' AS column_name, count(DISTINCT vital_id) AS distinct_values, (coalesce(sum(strlen(vital_id)), 0))::BIGINT AS bytes FROM vitals
    UNION ALL
    SELECT 'vitals' AS table_name, 'patient_id' AS column_name, count(DISTINCT patient_id) AS distinct_values, (coalesce(sum(strlen(patient_id)), 0))::BIGINT AS bytes FROM vitals
    UNION ALL
    SELECT 'vitals' AS table_name, 'encounter_id' AS column_name, count(DISTINCT encounter_id) AS distinct_values, (coalesce(sum(strlen(encounter_id)), 0))::BIGINT AS bytes FROM vitals
    UNION ALL
    SELECT 'vitals' AS table_name, 'facility_name' AS column_name, count(DISTINCT facility_name) AS distinct_values, (coalesce(sum(strlen(facility_name)), 0))::BIGINT AS bytes FROM vitals
    UNION ALL
    SELECT 'vitals' AS table_name, 'department' AS column_name, count(DISTINCT department) AS distinct_values, (coalesce(sum(strlen(department)), 0))::BIGINT AS bytes FROM vitals
    UNION ALL
    SELECT 'vitals' AS table_name, 'timestamp' AS column_name, count(DISTINCT timestamp) AS distinct_values, (coalesce(sum(strlen(timestamp)), 0))::BIGINT AS bytes FROM vitals
    UNION ALL
    SELECT 'vitals' AS table_name, 'heart_rate' AS column_name, count(DISTINCT heart_rate) AS distinct_values, (count(heart_rate) * 8)::BIGINT AS bytes FROM vitals
    UNION ALL
    SELECT 'vitals' AS table_name, 'systolic_bp' AS column_name, count(DISTINCT systolic_bp) AS distinct_values, (count(systolic_bp) * 8)::BIGINT AS bytes FROM vitals
    UNION ALL
    SELECT 'vitals' AS table_name, 'diastolic_bp' AS column_name, count(DISTINCT diastolic_bp) AS distinct_values, (count(diastolic_bp) * 8)::BIGINT AS bytes FROM vitals
    UNION ALL
    SELECT 'vitals' AS table_name, 'temperature_f' AS column_name, count(DISTINCT temperature_f) AS distinct_values, (count(temperature_f) * 8)::BIGINT AS bytes FROM vitals
    UNION ALL
    SELECT 'vitals' AS table_name, 'respiratory_rate' AS column_name, count(DISTINCT respiratory_rate) AS distinct_values, (count(respiratory_rate) * 8)::BIGINT AS bytes FROM vitals
    UNION ALL
    SELECT 'vitals' AS table_name, 'spo2_percent' AS column_name, count(DISTINCT spo2_percent) AS distinct_values, (count(spo2_percent) * 8)::BIGINT AS bytes FROM vitals
    UNION ALL
    SELECT 'vitals' AS table_name, 'pain_level' AS column_name, count(DISTINCT pain_level) AS distinct_values, (count(pain_level) * 8)::BIGINT AS bytes FROM vitals
    UNION ALL
    SELECT 'clinical_notes' AS table_name, 'note_id' AS column_name, count(DISTINCT note_id) AS distinct_values, (coalesce(sum(strlen(note_id)), 0))::BIGINT AS bytes FROM clinical_notes
    UNION ALL
    SELECT 'clinical_notes' AS table_name, 'patient_id' AS column_name, count(DISTINCT patient_id) AS distinct_values, (coalesce(sum(strlen(patient_id)), 0))::BIGINT AS bytes FROM clinical_notes
    UNION ALL
    SELECT 'clinical_notes' AS table_name, 'encounter_id' AS column_name, count(DISTINCT encounter_id) AS distinct_values, (coalesce(sum(strlen(encounter_id)), 0))::BIGINT AS bytes FROM clinical_notes
    UNION ALL
    SELECT 'clinical_notes' AS table_name, 'note_date' AS column_name, count(DISTINCT note_date) AS distinct_values, (coalesce(sum(strlen(note_date)), 0))::BIGINT AS bytes FROM clinical_notes
    UNION ALL
    SELECT 'clinical_notes' AS table_name, 'note_type' AS column_name, count(DISTINCT note_type) AS distinct_values, (coalesce(sum(strlen(note_type)), 0))::BIGINT AS bytes FROM clinical_notes
    UNION ALL
    SELECT 'clinical_notes' AS table_name, 'provider' AS column_name, count(DISTINCT provider) AS distinct_values, (coalesce(sum(strlen(provider)), 0))::BIGINT AS bytes FROM clinical_notes
    UNION ALL
    SELECT 'clinical_notes' AS table_name, 'note_text' AS column_name, count(DISTINCT note_text) AS distinct_values, (coalesce(sum(strlen(note_text)), 0))::BIGINT AS bytes FROM clinical_notes
    UNION ALL
    SELECT 'claims' AS table_name, 'claim_id' AS column_name, count(DISTINCT claim_id) AS distinct_values, (coalesce(sum(strlen(claim_id)), 0))::BIGINT AS bytes FROM claims
    UNION ALL
    SELECT 'claims' AS table_name, 'patient_id' AS column_name, count(DISTINCT patient_id) AS distinct_values, (coalesce(sum(strlen(patient_id)), 0))::BIGINT AS bytes FROM claims
    UNION ALL
    SELECT 'claims' AS table_name, 'encounter_id' AS column_name, count(DISTINCT encounter_id) AS distinct_values, (coalesce(sum(strlen(encounter_id)), 0))::BIGINT AS bytes FROM claims
    UNION ALL
    SELECT 'claims' AS table_name, 'claim_date' AS column_name, count(DISTINCT claim_date) AS distinct_values, (coalesce(sum(strlen(claim_date)), 0))::BIGINT AS bytes FROM claims
    UNION ALL
    SELECT 'claims' AS table_name, 'payer' AS column_name, count(DISTINCT payer) AS distinct_values, (coalesce(sum(strlen(payer)), 0))::BIGINT AS bytes FROM claims
    UNION ALL
    SELECT 'claims' AS table_name, 'payer_type' AS column_name, count(DISTINCT payer_type) AS distinct_values, (coalesce(sum(strlen(payer_type)), 0))::BIGINT AS bytes FROM claims
    UNION ALL
    SELECT 'claims' AS table_name, 'claim_amount' AS column_name, count(DISTINCT claim_amount) AS distinct_values, (count(claim_amount) * 8)::BIGINT AS bytes FROM claims
    UNION ALL
    SELECT 'claims' AS table_name, 'paid_amount' AS column_name, count(DISTINCT paid_amount) AS distinct_values, (count(paid_amount) * 8)::BIGINT AS bytes FROM claims
    UNION ALL
    SELECT 'claims' AS table_name, 'denied_amount' AS column_name, count(DISTINCT denied_amount) AS distinct_values, (count(denied_amount) * 8)::BIGINT AS bytes FROM claims
    UNION ALL
    SELECT 'claims' AS table_name, 'patient_responsibility' AS column_name, count(DISTINCT patient_responsibility) AS distinct_values, (count(patient_responsibility) * 8)::BIGINT AS bytes FROM claims
    UNION ALL
    SELECT 'claims' AS table_name, 'denial_reason' AS column_name, count(DISTINCT denial_reason) AS distinct_values, (coalesce(sum(strlen(denial_reason)), 0))::BIGINT AS bytes FROM claims
    UNION ALL
    SELECT 'claims' AS table_name, 'claim_status' AS column_name, count(DISTINCT claim_status) AS distinct_values, (coalesce(sum(strlen(claim_status)), 0))::BIGINT AS bytes FROM claims
    UNION ALL
    SELECT 'claims' AS table_name, 'days_to_payment' AS column_name, count(DISTINCT days_to_payment) AS distinct_values, (count(days_to_payment) * 8)::BIGINT AS bytes FROM claims
))
