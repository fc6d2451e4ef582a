-- uses: recent_vital_events
SELECT patient_id, facility_name, department, max(event_time) AS latest_reading,
       ((sum(heart_rate) * 2 + count(heart_rate)) // (2 * count(heart_rate)))::DOUBLE AS avg_heart_rate,
       round(avg(temperature_f::DECIMAL(12, 4)), 1)::DOUBLE AS avg_temperature,
       ((sum(respiratory_rate) * 2 + count(respiratory_rate)) // (2 * count(respiratory_rate)))::DOUBLE AS avg_respiratory_rate,
       ((sum(spo2_percent) * 2 + count(spo2_percent)) // (2 * count(spo2_percent)))::DOUBLE AS avg_spo2,
       count(*) AS alert_count
FROM recent_vital_events WHERE event_time > as_of - INTERVAL 5 MINUTE AND sirs_alert
GROUP BY ALL
