-- uses: silver_encounters, silver_patients
SELECT e.patient_id, e.encounter_year, e.ed_visit_count, e.facilities_visited, e.total_ed_charges,
       e.ed_visit_count >= 4 AS is_frequent_flyer, p.first_name, p.last_name, p.age, p.insurance_type, p.risk_score
FROM (SELECT patient_id, year(encounter_date)::INTEGER AS encounter_year, count(*) AS ed_visit_count,
             count(DISTINCT facility_name) AS facilities_visited, sum(total_charges::DECIMAL(18, 2))::DOUBLE AS total_ed_charges
      FROM silver_encounters WHERE encounter_type = 'ED' AND encounter_date IS NOT NULL GROUP BY ALL) e
LEFT JOIN silver_patients p USING (patient_id)
