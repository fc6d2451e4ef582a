-- uses: gold_readmissions, silver_encounters
SELECT count(*) AS stays,
       CASE WHEN stddev_pop(x) > 0 AND stddev_pop(y) > 0 THEN corr(x, y) END AS correlation,
       avg(CASE WHEN x >= 1 THEN y END) AS readmission_rate_with_ed, avg(CASE WHEN x = 0 THEN y END) AS readmission_rate_without_ed
FROM (SELECT coalesce(e.n, 0)::DOUBLE AS x, CASE WHEN r.was_readmitted THEN 1.0 ELSE 0.0 END AS y
      FROM gold_readmissions r
      LEFT JOIN (SELECT patient_id, count(*) AS n FROM silver_encounters WHERE encounter_type = 'ED' GROUP BY patient_id) e USING (patient_id))
