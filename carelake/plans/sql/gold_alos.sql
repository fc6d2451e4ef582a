-- uses: silver_encounters
SELECT primary_diagnosis_code, primary_diagnosis_description, facility_name, count(*) AS admission_count,
       ((sum(length_of_stay_days) * 20 + count(*)) // (2 * count(*))) / 10.0 AS avg_los,
       round(stddev_samp(length_of_stay_days)::DECIMAL(38, 10), 1)::DOUBLE AS stddev_los,
       min(length_of_stay_days)::INTEGER AS min_los, max(length_of_stay_days)::INTEGER AS max_los,
       ((sum(round(total_charges * 100)::BIGINT) * 2 + count(total_charges)) // (2 * count(total_charges))) / 100.0 AS avg_charges
FROM silver_encounters WHERE encounter_type = 'Inpatient' AND length_of_stay_days > 0
GROUP BY ALL
