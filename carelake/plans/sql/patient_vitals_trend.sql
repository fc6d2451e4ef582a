-- uses: valid_vital_events
SELECT msg_id, event_time, heart_rate, temperature_f, respiratory_rate, spo2_percent, sirs_alert
FROM valid_vital_events WHERE patient_id = 'P000000001'
