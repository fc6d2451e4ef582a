-- uses: gold_alos
SELECT primary_diagnosis_code, primary_diagnosis_description, sum(admission_count)::BIGINT AS total_admissions,
       ((sum(round(avg_los * 10)::BIGINT) * 2 + count(*)) // (2 * count(*))) / 10.0 AS avg_los
FROM gold_alos GROUP BY ALL HAVING sum(admission_count) >= 3
ORDER BY avg_los DESC, primary_diagnosis_code ASC NULLS LAST, primary_diagnosis_description ASC NULLS LAST LIMIT 10
