-- uses: silver_vitals
SELECT vital_id, patient_id, "timestamp",
       CASE WHEN heart_rate IS NOT NULL THEN greatest(40, least(180, heart_rate)) END::INTEGER AS heart_rate,
       CASE WHEN systolic_bp IS NOT NULL THEN greatest(60, least(220, systolic_bp)) END::INTEGER AS systolic_bp,
       CASE WHEN diastolic_bp IS NOT NULL THEN greatest(40, least(130, diastolic_bp)) END::INTEGER AS diastolic_bp,
       CASE WHEN temperature_f IS NOT NULL THEN round(greatest(95.0, least(106.0, temperature_f))::DECIMAL(12, 4), 1)::DOUBLE END AS temperature_f,
       CASE WHEN respiratory_rate IS NOT NULL THEN greatest(8, least(40, respiratory_rate)) END::INTEGER AS respiratory_rate,
       CASE WHEN spo2_percent IS NOT NULL THEN greatest(70, least(100, spo2_percent)) END::INTEGER AS spo2_percent
FROM silver_vitals
