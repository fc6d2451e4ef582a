-- uses: gold_encounter_summary, silver_patients
SELECT c.patient_id, p.first_name, p.last_name, c.encounter_count
FROM (SELECT patient_id, count(*) AS encounter_count, rank() OVER (ORDER BY count(*) DESC) AS rnk
      FROM gold_encounter_summary GROUP BY patient_id) c
LEFT JOIN silver_patients p USING (patient_id)
WHERE c.rnk <= 3
