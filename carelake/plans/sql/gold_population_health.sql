-- uses: silver_patients, silver_conditions
SELECT p.patient_id, coalesce(c.n, 0)::BIGINT AS chronic_condition_count, c.has_diabetes, c.has_heart_failure,
       c.has_copd, c.has_hypertension, c.has_ckd,
       CASE WHEN coalesce(c.n, 0) >= 3 THEN 'High (3+)' WHEN coalesce(c.n, 0) >= 1 THEN 'Moderate (1-2)' ELSE 'None' END AS multimorbidity
FROM silver_patients p LEFT JOIN (
    SELECT patient_id, count(*) AS n,
           bool_or(condition_category = 'Diabetes') AS has_diabetes, bool_or(condition_category = 'Heart Failure') AS has_heart_failure,
           bool_or(condition_category = 'COPD') AS has_copd, bool_or(condition_category = 'Hypertension') AS has_hypertension,
           bool_or(condition_category = 'Chronic Kidney Disease') AS has_ckd
    FROM silver_conditions WHERE condition_type = 'Chronic' GROUP BY patient_id) c USING (patient_id)
