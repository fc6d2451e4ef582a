-- uses: silver_encounters, silver_vitals, silver_conditions, silver_medications
SELECT encounter_id, patient_id, facility_name, readings, alert_readings, sepsis_diagnosed, first_alert_at, first_antibiotic,
       (first_antibiotic - first_alert_at::DATE)::INT AS days_to_antibiotic
FROM (SELECT e.encounter_id, e.patient_id, e.facility_name, coalesce(v.readings, 0) AS readings, coalesce(v.alert_readings, 0) AS alert_readings, v.first_alert_at, m.first_antibiotic,
             coalesce(left(e.primary_diagnosis_code, 3) IN ('A40', 'A41'), false)
             OR EXISTS (SELECT 1 FROM silver_conditions c WHERE c.encounter_id = e.encounter_id AND left(c.condition_code, 3) IN ('A40', 'A41')) AS sepsis_diagnosed
      FROM silver_encounters e
      LEFT JOIN (SELECT encounter_id, count(*) AS readings, count(*) FILTER (WHERE sirs_alert) AS alert_readings, min("timestamp") FILTER (WHERE sirs_alert) AS first_alert_at
                 FROM silver_vitals GROUP BY encounter_id) v USING (encounter_id)
      LEFT JOIN (SELECT encounter_id, min(start_date) AS first_antibiotic FROM silver_medications
                 WHERE lower(trim(medication_class)) = 'antibiotic' GROUP BY encounter_id) m USING (encounter_id))
WHERE sepsis_diagnosed OR alert_readings > 0
