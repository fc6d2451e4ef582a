-- uses: silver_encounters, silver_patients, gold_readmissions
SELECT e.attending_provider, e.patients, k.avg_risk_score, r.rate AS readmission_rate_pct, e.avg_los, e.avg_charges
FROM (SELECT attending_provider, count(DISTINCT patient_id) AS patients,
             avg(CASE WHEN encounter_type = 'Inpatient' THEN length_of_stay_days END) AS avg_los,
             avg(total_charges::DECIMAL(18, 2))::DOUBLE AS avg_charges
      FROM silver_encounters GROUP BY attending_provider) e
LEFT JOIN (SELECT d.attending_provider, avg(p.risk_score) AS avg_risk_score
           FROM (SELECT DISTINCT attending_provider, patient_id FROM silver_encounters) d
           JOIN silver_patients p USING (patient_id) GROUP BY d.attending_provider) k
  ON e.attending_provider IS NOT DISTINCT FROM k.attending_provider
LEFT JOIN (SELECT index_provider, (count(*) FILTER (WHERE was_readmitted)) * 100.0 / count(*) AS rate
           FROM gold_readmissions GROUP BY index_provider) r ON e.attending_provider IS NOT DISTINCT FROM r.index_provider
