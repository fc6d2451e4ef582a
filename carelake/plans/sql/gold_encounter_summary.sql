-- uses: silver_encounters, silver_patients
SELECT e.encounter_id, e.patient_id, e.encounter_date, e.discharge_date, e.encounter_type, e.facility_id, e.facility_name,
       e.department, e.primary_diagnosis_code, e.primary_diagnosis_description, e.attending_provider,
       e.discharge_disposition, e.length_of_stay_days, e.total_charges, e.encounter_month, e.encounter_year,
       e.encounter_quarter, e.day_of_week, e.is_weekend, e.los_category,
       p.age, p.age_group, p.gender, p.race, p.insurance_type, p.risk_category
FROM silver_encounters e LEFT JOIN silver_patients p USING (patient_id)
