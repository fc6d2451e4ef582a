-- uses: gold_population_health
SELECT condition, patient_count, ((patient_count * 2000 + total) // (2 * total)) / 10.0 AS prevalence_pct
FROM (SELECT count(*) AS total,
             count(*) FILTER (WHERE has_diabetes) AS "Diabetes", count(*) FILTER (WHERE has_heart_failure) AS "Heart Failure",
             count(*) FILTER (WHERE has_copd) AS "COPD", count(*) FILTER (WHERE has_hypertension) AS "Hypertension",
             count(*) FILTER (WHERE has_ckd) AS "Chronic Kidney Disease"
      FROM gold_population_health)
UNPIVOT (patient_count FOR condition IN ("Diabetes", "Heart Failure", "COPD", "Hypertension", "Chronic Kidney Disease"))
