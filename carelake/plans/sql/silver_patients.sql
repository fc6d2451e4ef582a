SELECT patient_id, first_name, last_name,
       CASE WHEN regexp_full_match(trim(date_of_birth), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(trim(date_of_birth), '%Y-%m-%d')::DATE END AS date_of_birth,
       age::INTEGER AS age, gender, race, zip_code, city, state, insurance_type, primary_care_provider,
       risk_score::DOUBLE AS risk_score,
       CASE WHEN age < 30 THEN '18-29' WHEN age < 45 THEN '30-44' WHEN age < 60 THEN '45-59'
            WHEN age < 75 THEN '60-74' ELSE '75+' END AS age_group,
       CASE WHEN risk_score < 1.5 THEN 'Low' WHEN risk_score < 3.0 THEN 'Medium' ELSE 'High' END AS risk_category
FROM (SELECT DISTINCT ON (patient_id) * FROM patients)
