-- uses: silver_encounters, silver_claims
SELECT facility_name, department, payer, count(claim_id) AS claims,
       sum(billed)::DOUBLE AS billed, sum(denied)::DOUBLE AS denied, sum(patient_share)::DOUBLE AS patient_share, sum(paid)::DOUBLE AS paid,
       (sum(billed) - sum(denied) - sum(patient_share) - sum(paid))::DOUBLE AS unexplained,
       count(*) FILTER (WHERE claim_id IS NULL) AS unbilled_encounters, sum(charges)::DOUBLE AS unbilled_charges
FROM (SELECT e.facility_name, e.department, c.payer, c.claim_id, coalesce(c.claim_amount, 0)::DECIMAL(18, 2) AS billed, coalesce(c.denied_amount, 0)::DECIMAL(18, 2) AS denied,
             coalesce(c.patient_responsibility, 0)::DECIMAL(18, 2) AS patient_share, coalesce(c.paid_amount, 0)::DECIMAL(18, 2) AS paid, 0::DECIMAL(18, 2) AS charges
      FROM silver_claims c LEFT JOIN silver_encounters e USING (encounter_id)
      UNION ALL
      SELECT facility_name, department, NULL, NULL, 0, 0, 0, 0, coalesce(total_charges, 0)::DECIMAL(18, 2)
      FROM silver_encounters e WHERE NOT EXISTS (SELECT 1 FROM silver_claims c WHERE c.encounter_id = e.encounter_id))
GROUP BY facility_name, department, payer
