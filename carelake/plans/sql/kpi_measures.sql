-- uses: gold_encounter_summary, gold_readmissions, gold_financial, gold_population_health
SELECT e.total_encounters, e.total_patients, e.ed_visits, e.inpatient_admissions, e.avg_length_of_stay,
       r.total_index_admissions, r.total_readmissions, r.readmission_rate, r.avg_days_to_readmission,
       f.total_revenue, f.total_billed, f.collection_rate, f.denial_rate, f.revenue_lost_to_denials,
       p.patients_with_multimorbidity, p.diabetes_prevalence
FROM (SELECT count(*) AS total_encounters, count(DISTINCT patient_id) AS total_patients,
             count(*) FILTER (WHERE encounter_type = 'ED') AS ed_visits,
             count(*) FILTER (WHERE encounter_type = 'Inpatient') AS inpatient_admissions,
             avg(CASE WHEN encounter_type = 'Inpatient' AND length_of_stay_days > 0 THEN length_of_stay_days END) AS avg_length_of_stay
      FROM gold_encounter_summary) e,
     (SELECT count(*) AS total_index_admissions, count(*) FILTER (WHERE was_readmitted) AS total_readmissions,
             coalesce(CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE was_readmitted))::DOUBLE / count(*) END, 0.0) AS readmission_rate,
             avg(CASE WHEN was_readmitted THEN days_to_readmission END) AS avg_days_to_readmission
      FROM gold_readmissions) r,
     (SELECT sum(paid_amount::DECIMAL(18, 2))::DOUBLE AS total_revenue, sum(claim_amount::DECIMAL(18, 2))::DOUBLE AS total_billed,
             coalesce(CASE WHEN sum(claim_amount) <> 0 THEN sum(paid_amount::DECIMAL(18, 2))::DOUBLE / sum(claim_amount::DECIMAL(18, 2))::DOUBLE END, 0.0) AS collection_rate,
             coalesce(CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE claim_status = 'Denied'))::DOUBLE / count(*) END, 0.0) AS denial_rate,
             sum(CASE WHEN claim_status = 'Denied' THEN claim_amount::DECIMAL(18, 2) END)::DOUBLE AS revenue_lost_to_denials
      FROM gold_financial) f,
     (SELECT count(DISTINCT CASE WHEN chronic_condition_count >= 3 THEN patient_id END) AS patients_with_multimorbidity,
             coalesce(CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE has_diabetes))::DOUBLE / count(*) END, 0.0) AS diabetes_prevalence
      FROM gold_population_health) p
