-- uses: gold_population_health, silver_patients
SELECT CASE GROUPING(age_group, gender, insurance_type) WHEN 7 THEN 0 WHEN 3 THEN 1 WHEN 1 THEN 2 ELSE 3 END::INTEGER AS level,
       age_group, gender, insurance_type, count(*) AS patients,
       count(*) FILTER (WHERE has_diabetes) AS diabetes, count(*) FILTER (WHERE has_heart_failure) AS heart_failure,
       count(*) FILTER (WHERE has_copd) AS copd, count(*) FILTER (WHERE has_hypertension) AS hypertension,
       count(*) FILTER (WHERE has_ckd) AS ckd
FROM gold_population_health h LEFT JOIN silver_patients p USING (patient_id)
GROUP BY ROLLUP (age_group, gender, insurance_type)
