-- uses: silver_encounters
SELECT *, (rank() OVER (ORDER BY bed_days DESC NULLS LAST))::INTEGER AS bed_days_rank,
       (rank() OVER (ORDER BY total_charges DESC NULLS LAST))::INTEGER AS charges_rank
FROM (SELECT primary_diagnosis_code, primary_diagnosis_description, count(*) AS stays,
             sum(length_of_stay_days)::BIGINT AS bed_days, sum(total_charges::DECIMAL(18, 2))::DOUBLE AS total_charges,
             avg(length_of_stay_days) AS avg_los,
             avg(length_of_stay_days) - (SELECT avg(length_of_stay_days) FROM silver_encounters WHERE encounter_type = 'Inpatient') AS los_vs_mean
      FROM silver_encounters WHERE encounter_type = 'Inpatient' GROUP BY ALL)
