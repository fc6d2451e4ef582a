-- uses: gold_readmissions
SELECT index_diagnosis_code, index_diagnosis, total_admissions, readmissions,
       ((readmissions * 2000 + total_admissions) // (2 * total_admissions)) / 10.0 AS readmission_rate_pct
FROM (SELECT index_diagnosis_code, index_diagnosis, count(*) AS total_admissions,
             count(*) FILTER (WHERE was_readmitted) AS readmissions
      FROM gold_readmissions GROUP BY ALL)
WHERE total_admissions >= 5
ORDER BY readmission_rate_pct DESC, total_admissions DESC, index_diagnosis_code ASC NULLS LAST, index_diagnosis ASC NULLS LAST
LIMIT 15
