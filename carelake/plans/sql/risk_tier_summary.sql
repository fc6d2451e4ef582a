-- uses: rule_based_risk
SELECT risk_tier, count(*) AS stays, ((sum(risk_points) * 2000 + count(*) * 100) // (count(*) * 200)) / 1000.0 AS avg_score,
       sum(actual_readmission)::BIGINT AS actual_readmissions
FROM (SELECT *, CASE WHEN readmission_risk_score <= 0.2 THEN 'Low' WHEN readmission_risk_score <= 0.5 THEN 'Medium'
                     WHEN readmission_risk_score <= 1.0 THEN 'High' END AS risk_tier FROM rule_based_risk)
WHERE risk_tier IS NOT NULL GROUP BY risk_tier
