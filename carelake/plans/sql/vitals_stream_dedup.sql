-- uses: valid_vital_events
SELECT msg_id, received_at, patient_id, event_time, heart_rate, temperature_f, respiratory_rate, spo2_percent, sirs_alert
FROM (SELECT *, row_number() OVER (PARTITION BY value ORDER BY msg_id) AS rn FROM valid_vital_events) WHERE rn = 1
