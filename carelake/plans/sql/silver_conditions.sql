SELECT condition_id, patient_id, encounter_id, condition_code, condition_description, condition_type,
       CASE WHEN regexp_full_match(trim(date_diagnosed), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(trim(date_diagnosed), '%Y-%m-%d')::DATE END AS date_diagnosed,
       status,
       CASE WHEN condition_code = 'I10' THEN 'Hypertension'
            WHEN starts_with(condition_code, 'E11') THEN 'Diabetes'
            WHEN starts_with(condition_code, 'I50') THEN 'Heart Failure'
            WHEN starts_with(condition_code, 'J44') THEN 'COPD'
            WHEN starts_with(condition_code, 'E78') THEN 'Hyperlipidemia'
            WHEN starts_with(condition_code, 'N18') THEN 'Chronic Kidney Disease'
            WHEN starts_with(condition_code, 'F32') THEN 'Depression'
            WHEN starts_with(condition_code, 'J45') THEN 'Asthma'
            WHEN starts_with(condition_code, 'I25') THEN 'Coronary Artery Disease'
            WHEN starts_with(condition_code, 'E66') THEN 'Obesity'
            ELSE 'Other' END AS condition_category
FROM (SELECT DISTINCT ON (condition_id) * FROM conditions)
