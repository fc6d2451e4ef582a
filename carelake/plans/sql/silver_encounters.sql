SELECT encounter_id, patient_id, d AS encounter_date, encounter_time,
       CASE WHEN regexp_full_match(trim(discharge_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(trim(discharge_date), '%Y-%m-%d')::DATE END AS discharge_date,
       encounter_type, facility_id, facility_name, department, primary_diagnosis_code,
       primary_diagnosis_description, attending_provider, discharge_disposition,
       length_of_stay_days::INTEGER AS length_of_stay_days, total_charges::DOUBLE AS total_charges,
       strftime(d, '%Y-%m') AS encounter_month, year(d)::INTEGER AS encounter_year,
       quarter(d)::INTEGER AS encounter_quarter, (dayofweek(d) + 1)::INTEGER AS day_of_week,
       CASE WHEN d IS NULL THEN NULL ELSE dayofweek(d) IN (0, 6) END AS is_weekend,
       CASE WHEN length_of_stay_days <= 0 THEN 'Same Day' WHEN length_of_stay_days <= 2 THEN 'Short (1-2 days)'
            WHEN length_of_stay_days <= 5 THEN 'Medium (3-5 days)' WHEN length_of_stay_days <= 10 THEN 'Long (6-10 days)'
            ELSE 'Extended (>10 days)' END AS los_category
FROM (SELECT *, CASE WHEN regexp_full_match(trim(encounter_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                     THEN try_strptime(trim(encounter_date), '%Y-%m-%d')::DATE END AS d
      FROM (SELECT DISTINCT ON (encounter_id) * FROM encounters))
