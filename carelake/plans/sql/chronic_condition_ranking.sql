-- uses: gold_chronic_conditions
SELECT condition_name, count(*) AS patient_count FROM gold_chronic_conditions GROUP BY ALL
ORDER BY patient_count DESC, condition_name
