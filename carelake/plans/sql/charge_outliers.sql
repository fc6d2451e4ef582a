-- uses: gold_patient_360
SELECT patient_id, total_charges, fence, (rank() OVER (ORDER BY total_charges DESC))::INTEGER AS charge_rank
FROM (SELECT patient_id, total_charges,
             (SELECT quantile_cont(total_charges, 0.75) + 1.5 * (quantile_cont(total_charges, 0.75) - quantile_cont(total_charges, 0.25))
              FROM gold_patient_360 WHERE total_charges IS NOT NULL) AS fence
      FROM gold_patient_360 WHERE total_charges IS NOT NULL)
WHERE total_charges > fence
