-- uses: recent_vital_events
SELECT facility_name, department, patients, alerting_patients,
       ((alerting_patients * 2000 + patients) // (2 * patients)) / 10.0 AS alert_pct
FROM (SELECT facility_name, department, count(DISTINCT patient_id) AS patients,
             count(DISTINCT CASE WHEN sirs_alert THEN patient_id END) AS alerting_patients
      FROM recent_vital_events WHERE event_time > as_of - INTERVAL 5 MINUTE GROUP BY ALL)
