-- uses: valid_vital_events
SELECT msg_id, received_at, patient_id, facility_name, department, condition, event_time, heart_rate, systolic_bp,
       diastolic_bp, temperature_f, respiratory_rate, spo2_percent, pain_level, sirs_criteria_met, sirs_alert
FROM valid_vital_events
