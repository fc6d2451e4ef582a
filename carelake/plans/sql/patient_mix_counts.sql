-- uses: silver_patients
SELECT age_group, risk_category, count(*) AS patient_count FROM silver_patients GROUP BY ALL
