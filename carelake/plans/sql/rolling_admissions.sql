-- uses: silver_encounters
SELECT strftime(m, '%Y-%m') AS month, coalesce(n, 0)::BIGINT AS inpatient_admissions,
       avg(coalesce(n, 0)) OVER (ORDER BY m ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS rolling_3m_avg
FROM (SELECT unnest(generate_series(min(date_trunc('month', encounter_date)), max(date_trunc('month', encounter_date)), INTERVAL 1 MONTH))::DATE AS m
      FROM silver_encounters WHERE encounter_date IS NOT NULL) cal
LEFT JOIN (SELECT date_trunc('month', encounter_date)::DATE AS m, count(*) AS n FROM silver_encounters
           WHERE encounter_type = 'Inpatient' AND encounter_date IS NOT NULL GROUP BY 1) i USING (m)
