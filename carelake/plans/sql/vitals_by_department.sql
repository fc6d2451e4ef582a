-- uses: recent_vital_events
SELECT facility_name, department, count(*) AS readings,
       avg(heart_rate) AS avg_hr, min(heart_rate) AS min_hr, max(heart_rate) AS max_hr,
       avg(temperature_f) AS avg_temp, min(temperature_f) AS min_temp, max(temperature_f) AS max_temp,
       avg(respiratory_rate) AS avg_rr, min(respiratory_rate) AS min_rr, max(respiratory_rate) AS max_rr,
       avg(spo2_percent) AS avg_spo2, min(spo2_percent) AS min_spo2, max(spo2_percent) AS max_spo2
FROM recent_vital_events GROUP BY ALL
