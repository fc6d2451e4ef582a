-- uses: normalize_verdicts
SELECT tp, fp, fn, tn, prec AS precision, rec AS recall,
       CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0.0 END AS f1,
       acc AS accuracy, rec AS tpr, CASE WHEN fp + tn > 0 THEN fp / (fp + tn) ELSE 0.0 END AS fpr,
       CASE WHEN acc >= 0.9 THEN 'reliable' WHEN acc >= 0.75 THEN 'moderate' ELSE 'unreliable' END AS reliability,
       failed_cases
FROM (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS prec,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS rec,
             CASE WHEN n > 0 THEN (tp + tn) / n ELSE 0.0 END AS acc
      FROM (SELECT count(*) FILTER (WHERE e = 'yes' AND verdict = 'yes') AS tp,
                   count(*) FILTER (WHERE e = 'no' AND verdict = 'yes') AS fp,
                   count(*) FILTER (WHERE e = 'yes' AND verdict = 'no') AS fn,
                   count(*) FILTER (WHERE e = 'no' AND verdict = 'no') AS tn,
                   count(*) AS n, count(*) FILTER (WHERE NOT agrees) AS failed_cases
            FROM (SELECT *, lower(trim(coalesce(expected_verdict, ''), E' \t\n\r')) AS e FROM normalize_verdicts)))
