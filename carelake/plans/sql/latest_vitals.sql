-- uses: valid_vital_events
SELECT patient_id, msg_id, facility_name, department, event_time, heart_rate, systolic_bp, diastolic_bp, temperature_f,
       respiratory_rate, spo2_percent, sirs_criteria_met, sirs_alert
FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY event_time DESC, msg_id DESC) AS rn FROM valid_vital_events)
WHERE rn = 1
