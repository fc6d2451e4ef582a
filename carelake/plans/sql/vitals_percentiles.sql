-- uses: recent_vital_events
SELECT facility_name,
       quantile_disc(heart_rate, 0.5)::INTEGER AS hr_p50, quantile_disc(heart_rate, 0.95)::INTEGER AS hr_p95,
       quantile_disc(temperature_f, 0.5)::DOUBLE AS temp_p50, quantile_disc(temperature_f, 0.95)::DOUBLE AS temp_p95,
       quantile_disc(spo2_percent, 0.05)::INTEGER AS spo2_p5, quantile_disc(spo2_percent, 0.5)::INTEGER AS spo2_p50
FROM recent_vital_events WHERE event_time > as_of - INTERVAL 10 MINUTE
GROUP BY facility_name
