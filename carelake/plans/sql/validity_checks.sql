SELECT 'patients' AS table_name, 'duplicate_key' AS "check", 'patient_id' AS "column", (SELECT count(*) FROM (SELECT patient_id FROM patients GROUP BY patient_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'encounters' AS table_name, 'duplicate_key' AS "check", 'encounter_id' AS "column", (SELECT count(*) FROM (SELECT encounter_id FROM encounters GROUP BY encounter_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'conditions' AS table_name, 'duplicate_key' AS "check", 'condition_id' AS "column", (SELECT count(*) FROM (SELECT condition_id FROM conditions GROUP BY condition_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'medications' AS table_name, 'duplicate_key' AS "check", 'medication_id' AS "column", (SELECT count(*) FROM (SELECT medication_id FROM medications GROUP BY medication_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'vitals' AS table_name, 'duplicate_key' AS "check", 'vital_id' AS "column", (SELECT count(*) FROM (SELECT vital_id FROM vitals GROUP BY vital_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'clinical_notes' AS table_name, 'duplicate_key' AS "check", 'note_id' AS "column", (SELECT count(*) FROM (SELECT note_id FROM clinical_notes GROUP BY note_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'claims' AS table_name, 'duplicate_key' AS "check", 'claim_id' AS "column", (SELECT count(*) FROM (SELECT claim_id FROM claims GROUP BY claim_id HAVING count(*) > 1)) AS violations
UNION ALL
SELECT 'patients', 'out_of_range', 'age', (SELECT count(*) FROM patients WHERE age IS NOT NULL AND (age < 18 OR age > 90))
UNION ALL
SELECT 'patients', 'out_of_range', 'risk_score', (SELECT count(*) FROM patients WHERE risk_score IS NOT NULL AND (risk_score < 0.5 OR risk_score > 4.5))
UNION ALL
SELECT 'encounters', 'out_of_range', 'length_of_stay_days', (SELECT count(*) FROM encounters WHERE length_of_stay_days IS NOT NULL AND length_of_stay_days < 0)
UNION ALL
SELECT 'encounters', 'out_of_range', 'total_charges', (SELECT count(*) FROM encounters WHERE total_charges IS NOT NULL AND total_charges < 0)
UNION ALL
SELECT 'claims', 'out_of_range', 'claim_amount', (SELECT count(*) FROM claims WHERE claim_amount IS NOT NULL AND claim_amount < 0)
UNION ALL
SELECT 'vitals', 'out_of_range', 'heart_rate', (SELECT count(*) FROM vitals WHERE heart_rate IS NOT NULL AND (heart_rate < 40 OR heart_rate > 180))
UNION ALL
SELECT 'vitals', 'out_of_range', 'systolic_bp', (SELECT count(*) FROM vitals WHERE systolic_bp IS NOT NULL AND (systolic_bp < 60 OR systolic_bp > 220))
UNION ALL
SELECT 'vitals', 'out_of_range', 'diastolic_bp', (SELECT count(*) FROM vitals WHERE diastolic_bp IS NOT NULL AND (diastolic_bp < 40 OR diastolic_bp > 130))
UNION ALL
SELECT 'vitals', 'out_of_range', 'temperature_f', (SELECT count(*) FROM vitals WHERE temperature_f IS NOT NULL AND (temperature_f < 95 OR temperature_f > 106))
UNION ALL
SELECT 'vitals', 'out_of_range', 'respiratory_rate', (SELECT count(*) FROM vitals WHERE respiratory_rate IS NOT NULL AND (respiratory_rate < 8 OR respiratory_rate > 40))
UNION ALL
SELECT 'vitals', 'out_of_range', 'spo2_percent', (SELECT count(*) FROM vitals WHERE spo2_percent IS NOT NULL AND (spo2_percent < 70 OR spo2_percent > 100))
