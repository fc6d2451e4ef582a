-- uses: recent_vital_events
SELECT facility_name, department, count(DISTINCT patient_id) AS patients,
       count(DISTINCT CASE WHEN sirs_alert THEN patient_id END) AS alerting_patients,
       avg(heart_rate) AS avg_heart_rate, avg(spo2_percent) AS avg_spo2,
       count(DISTINCT CASE WHEN spo2_percent < 90 THEN patient_id END) AS low_spo2_patients
FROM recent_vital_events WHERE event_time > as_of - INTERVAL 5 MINUTE
GROUP BY ALL
