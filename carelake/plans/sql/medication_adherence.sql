-- uses: silver_medications
SELECT patient_id, medication, orders, first_day, days_observed, days_covered::INT AS days_covered, days_covered / days_observed AS adherence, longest_gap::INT AS longest_gap
FROM (SELECT patient_id, medication, any_value(orders) AS orders, any_value(first_day) AS first_day, any_value(days_observed)::INT AS days_observed,
             count(*) FILTER (WHERE covered) AS days_covered, coalesce(max(uncovered), 0) AS longest_gap
      FROM (SELECT *, CASE WHEN NOT covered THEN count(*) OVER (PARTITION BY patient_id, medication, covered, stretch) END AS uncovered
            FROM (SELECT *, count(*) FILTER (WHERE covered) OVER (PARTITION BY patient_id, medication ORDER BY day) AS stretch
                  FROM (SELECT g.patient_id, g.medication, g.orders, g.first_day, g.as_of - g.first_day + 1 AS days_observed, d.day,
                               len(list_filter(g.periods, lambda p: p.a <= d.day AND (p.b IS NULL OR p.b >= d.day))) > 0 AS covered
                        FROM (SELECT patient_id, lower(trim(medication_name)) AS medication, count(*) AS orders, min(start_date) AS first_day, max(as_of) AS as_of,
                                     list({'a': start_date, 'b': end_date}) AS periods
                              FROM silver_medications, (SELECT max(start_date) AS as_of FROM silver_medications)
                              WHERE start_date IS NOT NULL GROUP BY ALL) g,
                             LATERAL (SELECT g.first_day + i::INT AS day FROM range(g.as_of - g.first_day + 1) r(i)) d)))
      GROUP BY patient_id, medication)
