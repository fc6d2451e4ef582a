-- uses: recent_vital_events
SELECT date_trunc('minute', event_time) AS window_start, facility_name, count(*) AS alert_count
FROM recent_vital_events WHERE event_time > as_of - INTERVAL 30 MINUTE AND sirs_alert
GROUP BY ALL
