-- uses: silver_patients, silver_claims
SELECT 'insurance_mix' AS segmentation, insurance_type AS segment, count(*) AS count,
       ((count(*) * 2000 + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ())) / 10.0 AS share_pct
FROM silver_patients GROUP BY insurance_type
UNION ALL
SELECT 'claim_status', claim_status, count(*),
       ((count(*) * 2000 + sum(count(*)) OVER ()) // (2 * sum(count(*)) OVER ())) / 10.0
FROM silver_claims GROUP BY claim_status
UNION ALL
SELECT 'high_risk_by_insurance', insurance_type, count(*) FILTER (WHERE risk_category = 'High'),
       ((count(*) FILTER (WHERE risk_category = 'High') * 2000 + count(*)) // (2 * count(*))) / 10.0
FROM silver_patients GROUP BY insurance_type
