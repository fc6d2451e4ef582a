-- uses: gold_patient_360
SELECT patient_id, first_name, last_name, age, insurance_type, total_encounters, ed_visits, inpatient_visits, total_charges
FROM gold_patient_360 WHERE is_high_utilizer
