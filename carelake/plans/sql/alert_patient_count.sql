-- uses: recent_vital_events
SELECT count(DISTINCT CASE WHEN sirs_alert THEN patient_id END) AS alerting_patients
FROM recent_vital_events WHERE event_time > as_of - INTERVAL 5 MINUTE
