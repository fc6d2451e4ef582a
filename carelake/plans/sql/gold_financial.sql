-- uses: silver_claims, silver_encounters
SELECT c.*, e.encounter_type, e.facility_name, e.department, e.primary_diagnosis_description, e.encounter_month, e.encounter_year
FROM silver_claims c LEFT JOIN silver_encounters e ON c.encounter_id = e.encounter_id
