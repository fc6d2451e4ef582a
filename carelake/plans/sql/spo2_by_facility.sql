-- uses: recent_vital_events
SELECT time_bucket(INTERVAL 30 SECOND, event_time) AS window_start, facility_name,
       CASE WHEN count(spo2_percent) > 0 THEN ((sum(spo2_percent) * 20 + count(spo2_percent)) // (2 * count(spo2_percent))) / 10.0 END AS avg_spo2
FROM recent_vital_events WHERE event_time > as_of - INTERVAL 10 MINUTE
GROUP BY ALL
