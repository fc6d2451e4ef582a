-- uses: gold_financial, gold_encounter_summary
SELECT s.insurance_type, count(*) AS total_claims, count(*) FILTER (WHERE f.claim_status = 'Denied') AS denied_claims,
       (count(*) FILTER (WHERE f.claim_status = 'Denied'))::DOUBLE / count(*) AS denial_rate
FROM gold_financial f LEFT JOIN gold_encounter_summary s ON f.encounter_id = s.encounter_id
GROUP BY s.insurance_type
