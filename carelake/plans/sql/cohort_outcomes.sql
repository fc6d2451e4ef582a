-- uses: gold_readmissions, gold_population_health, silver_patients, silver_encounters
SELECT cohort, count(*) AS index_stays, (count(*) FILTER (WHERE was_readmitted)) * 100.0 / count(*) AS readmission_rate_pct,
       avg(index_los) AS avg_los, avg(total_charges::DECIMAL(18, 2))::DOUBLE AS avg_charges
FROM (SELECT r.was_readmitted, r.index_los, e.total_charges, coalesce(h.has_diabetes, false) AS dm,
             coalesce(h.has_heart_failure, false) AS hf, coalesce(h.chronic_condition_count, 0) AS cc, p.risk_category
      FROM gold_readmissions r LEFT JOIN gold_population_health h USING (patient_id)
      LEFT JOIN silver_patients p USING (patient_id)
      LEFT JOIN silver_encounters e ON e.encounter_id = r.index_encounter_id) s,
     (VALUES ('diabetes'), ('multimorbidity_3plus'), ('risk_low'), ('risk_medium'), ('risk_high'),
             ('diabetes_and_heart_failure'), ('neither_diabetes_nor_heart_failure')) c(cohort)
WHERE (cohort = 'diabetes' AND dm) OR (cohort = 'multimorbidity_3plus' AND cc >= 3)
   OR (cohort = 'risk_low' AND risk_category = 'Low') OR (cohort = 'risk_medium' AND risk_category = 'Medium')
   OR (cohort = 'risk_high' AND risk_category = 'High') OR (cohort = 'diabetes_and_heart_failure' AND dm AND hf)
   OR (cohort = 'neither_diabetes_nor_heart_failure' AND NOT dm AND NOT hf)
GROUP BY cohort
