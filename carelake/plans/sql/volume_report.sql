-- uses: gold_encounter_summary
SELECT CASE GROUPING(encounter_month, facility_name, encounter_type, day_of_week) WHEN 5 THEN 'month_type'
            WHEN 9 THEN 'facility_type' WHEN 14 THEN 'weekday' ELSE 'total' END AS grouping_set,
       encounter_month, facility_name, encounter_type, day_of_week,
       count(*) AS total_encounters, count(*) FILTER (WHERE encounter_type = 'ED') AS ed_visits,
       count(*) FILTER (WHERE encounter_type = 'Inpatient') AS inpatient_admissions,
       avg(CASE WHEN encounter_type = 'Inpatient' AND length_of_stay_days > 0 THEN length_of_stay_days END) AS avg_length_of_stay
FROM gold_encounter_summary
GROUP BY GROUPING SETS ((encounter_month, encounter_type), (facility_name, encounter_type), (day_of_week), ())
