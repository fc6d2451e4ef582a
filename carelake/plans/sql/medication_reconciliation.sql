-- uses: silver_encounters, silver_medications
SELECT encounter_id, patient_id, medication,
       CASE WHEN NOT bool_or(home) THEN 'new' WHEN NOT bool_or(leaving) THEN 'stop' ELSE 'continue' END AS action,
       count(*) FILTER (WHERE leaving) AS discharge_orders,
       coalesce(bool_or(leaving AND EXISTS (
           SELECT 1 FROM silver_medications o
           WHERE o.patient_id = a.patient_id AND o.start_date <= a.discharge_date AND (o.end_date IS NULL OR o.end_date >= a.discharge_date)
             AND lower(trim(o.medication_class)) = a.class AND lower(trim(o.medication_name)) <> a.medication)), false) AS duplicate_class
FROM (SELECT e.encounter_id, e.patient_id, e.discharge_date, lower(trim(m.medication_name)) AS medication, lower(trim(m.medication_class)) AS class,
             m.start_date < e.encounter_date AND (m.end_date IS NULL OR m.end_date >= e.encounter_date) AS home,
             m.start_date <= e.discharge_date AND (m.end_date IS NULL OR m.end_date >= e.discharge_date) AS leaving
      FROM silver_encounters e JOIN silver_medications m USING (patient_id)
      WHERE e.encounter_type = 'Inpatient' AND e.discharge_date >= e.encounter_date) a
WHERE home OR leaving
GROUP BY encounter_id, patient_id, medication
