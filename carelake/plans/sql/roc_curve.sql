-- uses: rule_based_risk
SELECT threshold,
       CASE WHEN n_all > 0 THEN fp / n_all END AS fpr, CASE WHEN p_all > 0 THEN tp / p_all END AS tpr
FROM (SELECT threshold,
             sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
             sum(pos) OVER () AS p_all, sum(neg) OVER () AS n_all
      FROM (SELECT readmission_risk_score AS threshold, sum(actual_readmission)::DOUBLE AS pos,
                   sum(1 - actual_readmission)::DOUBLE AS neg
            FROM rule_based_risk GROUP BY 1))
