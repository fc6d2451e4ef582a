-- uses: silver_encounters
SELECT o.facility_id, o.day, o.occupied_beds, f.licensed_beds::INTEGER AS licensed_beds,
       CASE WHEN f.licensed_beds > 0 THEN ((o.occupied_beds * 20000 + f.licensed_beds) // (2 * f.licensed_beds)) / 100.0 END AS occupancy_pct
FROM (SELECT facility_id, day::DATE AS day, count(*) AS occupied_beds
      FROM (SELECT facility_id, unnest(generate_series(encounter_date, encounter_date + length_of_stay_days - 1, INTERVAL 1 DAY)) AS day
            FROM silver_encounters
            WHERE encounter_type = 'Inpatient' AND encounter_date IS NOT NULL AND length_of_stay_days >= 1)
      GROUP BY ALL) o
LEFT JOIN (SELECT DISTINCT ON (facility_id) facility_id, licensed_beds FROM facilities) f USING (facility_id)
