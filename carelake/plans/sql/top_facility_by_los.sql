-- uses: gold_encounter_summary
SELECT facility_name, avg_los FROM (
    SELECT facility_name, avg(length_of_stay_days) AS avg_los, max(avg(length_of_stay_days)) OVER () AS best
    FROM gold_encounter_summary WHERE encounter_type = 'Inpatient' GROUP BY facility_name)
WHERE avg_los = best
