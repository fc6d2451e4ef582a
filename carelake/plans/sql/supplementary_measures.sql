-- uses: silver_encounters, silver_claims, gold_ed_utilization
SELECT (SELECT avg(total_charges::DECIMAL(18, 2))::DOUBLE FROM silver_encounters) AS avg_charges_per_encounter,
       (SELECT sum(denied_amount::DECIMAL(18, 2))::DOUBLE FROM silver_claims) AS total_denied_amount,
       (SELECT count(DISTINCT patient_id) FROM gold_ed_utilization WHERE is_frequent_flyer) AS frequent_flyer_patients,
       (SELECT count(DISTINCT facility_name) FROM silver_encounters) AS facility_count
