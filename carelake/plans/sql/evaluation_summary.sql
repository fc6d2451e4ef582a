-- uses: normalize_verdicts
SELECT run_id, count(*) AS total, count(*) FILTER (WHERE verdict = 'yes') AS passed,
       count(*) FILTER (WHERE verdict = 'no') AS failed, count(*) FILTER (WHERE starts_with(verdict, 'unexpected')) AS uncertain,
       (count(*) FILTER (WHERE verdict = 'yes'))::DOUBLE / count(*) AS pass_rate
FROM normalize_verdicts GROUP BY run_id
