-- uses: silver_encounters, gold_readmissions
SELECT v.facility_name, v.total_encounters, v.inpatient_encounters, v.ed_encounters,
       CASE WHEN v.los_n > 0 THEN ((v.los_sum * 200 + v.los_n) // (2 * v.los_n)) / 100.0 END AS avg_inpatient_los,
       v.total_charges, v.unique_patients, r.index_admissions, r.readmissions_count,
       CASE WHEN r.index_admissions > 0 THEN ((r.readmissions_count * 20000 + r.index_admissions) // (2 * r.index_admissions)) / 100.0 END AS readmission_rate_pct
FROM (SELECT facility_name, count(*) AS total_encounters,
             count(*) FILTER (WHERE encounter_type = 'Inpatient') AS inpatient_encounters,
             count(*) FILTER (WHERE encounter_type = 'ED') AS ed_encounters,
             sum(CASE WHEN encounter_type = 'Inpatient' THEN length_of_stay_days END) AS los_sum,
             count(CASE WHEN encounter_type = 'Inpatient' THEN length_of_stay_days END) AS los_n,
             sum(total_charges::DECIMAL(18, 2))::DOUBLE AS total_charges, count(DISTINCT patient_id) AS unique_patients
      FROM silver_encounters GROUP BY facility_name) v
LEFT JOIN (SELECT index_facility, count(*) AS index_admissions, count(*) FILTER (WHERE was_readmitted) AS readmissions_count
           FROM gold_readmissions GROUP BY index_facility) r ON v.facility_name IS NOT DISTINCT FROM r.index_facility
