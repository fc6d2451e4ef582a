-- uses: gold_population_health, silver_patients
SELECT f.patient_id, f.condition_name, p.age, p.gender, p.insurance_type
FROM (SELECT patient_id, 'Diabetes' AS condition_name FROM gold_population_health WHERE has_diabetes
      UNION ALL SELECT patient_id, 'Heart Failure' FROM gold_population_health WHERE has_heart_failure
      UNION ALL SELECT patient_id, 'COPD' FROM gold_population_health WHERE has_copd
      UNION ALL SELECT patient_id, 'Hypertension' FROM gold_population_health WHERE has_hypertension
      UNION ALL SELECT patient_id, 'Chronic Kidney Disease' FROM gold_population_health WHERE has_ckd) f
LEFT JOIN silver_patients p USING (patient_id)
