-- uses: silver_encounters, gold_readmissions, gold_financial
SELECT *, (rank() OVER (ORDER BY readmission_rate_pct ASC NULLS LAST))::INTEGER AS rank, readmission_rate_pct > 15 AS above_benchmark
FROM (SELECT e.facility_name, r.rate AS readmission_rate_pct, e.avg_los, e.ed_visits, d.rate AS denial_rate_pct, e.total_charges
      FROM (SELECT facility_name,
                   avg(CASE WHEN encounter_type = 'Inpatient' AND length_of_stay_days > 0 THEN length_of_stay_days END) AS avg_los,
                   count(*) FILTER (WHERE encounter_type = 'ED') AS ed_visits, sum(total_charges::DECIMAL(18, 2))::DOUBLE AS total_charges
            FROM silver_encounters GROUP BY facility_name) e
      LEFT JOIN (SELECT index_facility, (count(*) FILTER (WHERE was_readmitted)) * 100.0 / count(*) AS rate
                 FROM gold_readmissions GROUP BY index_facility) r ON e.facility_name IS NOT DISTINCT FROM r.index_facility
      LEFT JOIN (SELECT facility_name, (count(*) FILTER (WHERE claim_status = 'Denied')) * 100.0 / count(*) AS rate
                 FROM gold_financial GROUP BY facility_name) d ON e.facility_name IS NOT DISTINCT FROM d.facility_name)
