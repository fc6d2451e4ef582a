-- uses: recent_vital_events
SELECT msg_id, patient_id, event_time, heart_rate FROM recent_vital_events
WHERE patient_id IN ('P000000001') AND event_time > as_of - INTERVAL 10 MINUTE
