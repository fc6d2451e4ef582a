-- uses: rule_based_risk
SELECT threshold, tp / (tp + fp) AS precision, CASE WHEN p_all > 0 THEN tp / p_all END AS recall
FROM (SELECT threshold,
             sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
             sum(pos) OVER () AS p_all
      FROM (SELECT readmission_risk_score AS threshold, sum(actual_readmission)::DOUBLE AS pos,
                   sum(1 - actual_readmission)::DOUBLE AS neg
            FROM rule_based_risk GROUP BY 1))
