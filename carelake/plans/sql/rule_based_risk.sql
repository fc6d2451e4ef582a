-- uses: gold_readmissions, silver_patients, silver_conditions
SELECT index_encounter_id, patient_id, pts AS risk_points, pts / 100.0 AS readmission_risk_score,
       CASE WHEN was_readmitted THEN 1 ELSE 0 END AS actual_readmission
FROM (SELECT r.index_encounter_id, r.patient_id, r.was_readmitted, least(70,
        8 + CASE WHEN p.age >= 75 THEN 10 WHEN p.age >= 65 THEN 5 ELSE 0 END
          + CASE WHEN coalesce(c.n, 0) >= 5 THEN 14 WHEN coalesce(c.n, 0) >= 3 THEN 8 WHEN coalesce(c.n, 0) >= 1 THEN 3 ELSE 0 END
          + coalesce(c.pts, 0)
          + CASE WHEN r.index_diagnosis_code IN ('I50.9', 'J44.1', 'A41.9', 'J96.01', 'I21.9') THEN 8 ELSE 0 END
          + CASE WHEN r.index_los >= 14 THEN 10 WHEN r.index_los >= 7 THEN 5 ELSE 0 END
          + CASE WHEN r.index_disposition = 'Skilled Nursing Facility' THEN 6 WHEN r.index_disposition = 'Home with Home Health' THEN 3 ELSE 0 END
          + CASE WHEN p.risk_score > 3.5 THEN 8 WHEN p.risk_score > 2.5 THEN 3 ELSE 0 END
          + CASE WHEN p.insurance_type = 'Medicare' THEN 4 WHEN p.insurance_type = 'Medicaid' THEN 3 ELSE 0 END)::INTEGER AS pts
      FROM gold_readmissions r LEFT JOIN silver_patients p USING (patient_id)
      LEFT JOIN (SELECT patient_id, count(*) AS n,
                        max(CASE WHEN condition_code = 'I50.9' THEN 10 ELSE 0 END) + max(CASE WHEN condition_code = 'J44.1' THEN 7 ELSE 0 END)
                      + max(CASE WHEN condition_code = 'N18.9' THEN 5 ELSE 0 END) + max(CASE WHEN condition_code = 'F32.9' THEN 4 ELSE 0 END) AS pts
                 FROM silver_conditions WHERE condition_type = 'Chronic' GROUP BY patient_id) c USING (patient_id))
