-- uses: gold_readmissions, silver_patients
SELECT index_facility, index_diagnosis_code, count(*) AS stays, count(*) FILTER (WHERE was_readmitted) AS readmissions,
       sum(expectation) AS expected_readmissions,
       CASE WHEN sum(expectation) > 0 THEN count(*) FILTER (WHERE was_readmitted) / sum(expectation) END AS excess_ratio
FROM (SELECT r.index_facility, r.index_diagnosis_code, r.was_readmitted,
             avg(r.was_readmitted::INT) OVER (PARTITION BY r.index_diagnosis_code, p.age_group, p.risk_category) AS expectation
      FROM gold_readmissions r LEFT JOIN silver_patients p USING (patient_id))
GROUP BY index_facility, index_diagnosis_code
