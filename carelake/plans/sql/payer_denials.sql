-- uses: silver_claims
SELECT payer, count(*) AS total_claims, count(*) FILTER (WHERE claim_status = 'Denied') AS denied_claims,
       ((count(*) FILTER (WHERE claim_status = 'Denied') * 20000 + count(*)) // (2 * count(*))) / 100.0 AS denial_rate_pct,
       sum(claim_amount::DECIMAL(18, 2))::DOUBLE AS total_billed,
       sum(paid_amount::DECIMAL(18, 2))::DOUBLE AS total_collected,
       CASE WHEN sum(claim_amount) <> 0 THEN round(100 * sum(paid_amount::DECIMAL(18, 2))::DOUBLE
            / sum(claim_amount::DECIMAL(18, 2))::DOUBLE, 2) END AS collection_rate_pct
FROM silver_claims GROUP BY payer
