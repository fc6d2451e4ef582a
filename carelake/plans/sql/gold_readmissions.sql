-- uses: silver_encounters
SELECT i.patient_id, i.encounter_id AS index_encounter_id, i.encounter_date AS index_admission_date,
       i.discharge_date AS index_discharge_date, i.primary_diagnosis_code AS index_diagnosis_code,
       i.primary_diagnosis_description AS index_diagnosis, i.facility_name AS index_facility,
       i.attending_provider AS index_provider, i.length_of_stay_days AS index_los,
       i.discharge_disposition AS index_disposition,
       f.cand_id AS readmit_encounter_id, f.cand_date AS readmit_date, f.cand_id IS NOT NULL AS was_readmitted,
       (f.cand_date - i.discharge_date)::INTEGER AS days_to_readmission
FROM (SELECT * FROM silver_encounters WHERE encounter_type = 'Inpatient') i
LEFT JOIN (
    SELECT idx_id, arg_min(cand_id, (cand_date, cand_id)) AS cand_id, min(cand_date) AS cand_date
    FROM (SELECT a.encounter_id AS idx_id, b.encounter_id AS cand_id, b.encounter_date AS cand_date
          FROM silver_encounters a JOIN silver_encounters b
            ON a.patient_id = b.patient_id AND a.encounter_id <> b.encounter_id
           AND b.encounter_type = 'Inpatient'
           AND b.encounter_date BETWEEN a.discharge_date + 1 AND a.discharge_date + 30
          WHERE a.encounter_type = 'Inpatient'
            AND coalesce(a.discharge_disposition NOT IN ('Expired', 'Against Medical Advice'), true))
    GROUP BY idx_id) f ON f.idx_id = i.encounter_id
