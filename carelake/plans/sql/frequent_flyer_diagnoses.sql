-- uses: silver_encounters, gold_ed_utilization
SELECT primary_diagnosis_description, count(*) AS visit_count
FROM silver_encounters e
WHERE e.encounter_type = 'ED' AND e.encounter_date IS NOT NULL
  AND EXISTS (SELECT 1 FROM gold_ed_utilization u WHERE u.is_frequent_flyer AND u.patient_id = e.patient_id
              AND u.encounter_year = e.encounter_year)
GROUP BY ALL ORDER BY visit_count DESC, primary_diagnosis_description ASC NULLS LAST LIMIT 10
