-- uses: silver_encounters
SELECT encounter_month, count(*) AS total_encounters,
       count(*) FILTER (WHERE encounter_type = 'ED') AS ed_visits,
       count(*) FILTER (WHERE encounter_type = 'Inpatient') AS inpatient_admissions,
       count(*) FILTER (WHERE encounter_type = 'Outpatient') AS outpatient_visits
FROM silver_encounters GROUP BY encounter_month
