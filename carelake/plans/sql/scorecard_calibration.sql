-- uses: rule_based_risk
SELECT risk_band, count(*) AS stays, sum(risk_points) / (count(*) * 100.0) AS mean_predicted,
       sum(actual_readmission)::BIGINT / count(*) AS observed_rate, sum(actual_readmission)::BIGINT AS readmissions
FROM (SELECT *, (least(floor(readmission_risk_score * 10), 9) + 1)::INTEGER AS risk_band FROM rule_based_risk)
GROUP BY risk_band
