-- uses: rule_based_risk
SELECT auc AS roc_auc, ap AS average_precision,
       CASE WHEN auc IS NULL THEN NULL WHEN auc >= 0.80 THEN 'excellent' WHEN auc >= 0.75 THEN 'good'
            WHEN auc >= 0.70 THEN 'acceptable' ELSE 'poor' END AS grade,
       CASE WHEN auc IS NULL THEN NULL WHEN auc > 0.76 THEN 'better' WHEN auc > 0.72 THEN 'on par' ELSE 'below' END AS benchmark
FROM (SELECT CASE WHEN p_all > 0 AND n_all > 0 THEN sum(pos * ((n_all - fp) + 0.5 * neg)) / (p_all * n_all) END AS auc,
             CASE WHEN p_all > 0 AND n_all > 0 THEN sum(pos * tp / (tp + fp)) / p_all END AS ap
      FROM (SELECT pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp,
                   sum(pos) OVER () AS p_all, sum(neg) OVER () AS n_all
            FROM (SELECT readmission_risk_score AS threshold, sum(actual_readmission)::DOUBLE AS pos,
                         sum(1 - actual_readmission)::DOUBLE AS neg FROM rule_based_risk GROUP BY 1))
      GROUP BY p_all, n_all)
