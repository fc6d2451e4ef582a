SELECT medication_id, patient_id, encounter_id, medication_name, medication_class, dosage, frequency, prescriber,
       CASE WHEN regexp_full_match(trim(start_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(start_date), '%Y-%m-%d')::DATE END AS start_date,
       CASE WHEN regexp_full_match(trim(end_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(end_date), '%Y-%m-%d')::DATE END AS end_date,
       status
FROM (SELECT DISTINCT ON (medication_id) * FROM medications)
