-- uses: silver_encounters
SELECT primary_diagnosis_description, count(*) AS encounter_count FROM silver_encounters
GROUP BY ALL ORDER BY encounter_count DESC, primary_diagnosis_description ASC NULLS LAST LIMIT 10
