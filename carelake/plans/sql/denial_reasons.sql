-- uses: silver_claims
SELECT payer_type, denial_reason, denied_claims, denied_billed,
       ((denied_claims * 2000 + n) // (2 * n)) / 10.0 AS share_of_payer_denials_pct
FROM (SELECT payer_type, denial_reason, count(*) AS denied_claims, sum(claim_amount::DECIMAL(18, 2))::DOUBLE AS denied_billed,
             sum(count(*)) OVER (PARTITION BY payer_type) AS n
      FROM silver_claims WHERE claim_status = 'Denied' GROUP BY payer_type, denial_reason)
