-- uses: valid_vital_events
SELECT msg_id, patient_id, facility_name, department, event_time, temperature_f,
       CASE WHEN temperature_f > 100.4 THEN 'fever' ELSE 'hypothermia' END AS anomaly
FROM valid_vital_events WHERE temperature_f > 100.4 OR temperature_f < 96.8
