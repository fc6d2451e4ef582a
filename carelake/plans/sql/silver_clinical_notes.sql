SELECT note_id, patient_id, encounter_id,
       CASE WHEN regexp_full_match(trim(note_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(trim(note_date), '%Y-%m-%d')::DATE END AS note_date,
       note_type, provider, note_text
FROM (SELECT DISTINCT ON (note_id) * FROM clinical_notes)
