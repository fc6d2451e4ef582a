-- uses: silver_patients, silver_encounters, silver_claims, gold_population_health
SELECT p.patient_id, p.first_name, p.last_name, p.age, p.gender, p.insurance_type, p.risk_score, p.risk_category,
       e.total_encounters, e.inpatient_visits, e.ed_visits, e.outpatient_visits, e.avg_los, e.total_charges,
       e.first_encounter_date, e.last_encounter_date,
       c.total_claims, c.denied_claims, c.total_billed, c.total_paid,
       coalesce(CASE WHEN c.total_claims > 0 THEN ((c.denied_claims * 2000 + c.total_claims) // (2 * c.total_claims)) / 10.0 END, 0.0) AS denial_rate,
       h.chronic_condition_count, h.has_diabetes, h.has_heart_failure, h.has_copd, h.has_hypertension, h.has_ckd, h.multimorbidity,
       coalesce(e.ed_visits >= 4 OR e.inpatient_visits >= 3, false) AS is_high_utilizer
FROM silver_patients p
LEFT JOIN (SELECT patient_id, count(*) AS total_encounters,
                  count(*) FILTER (WHERE encounter_type = 'Inpatient') AS inpatient_visits,
                  count(*) FILTER (WHERE encounter_type = 'ED') AS ed_visits,
                  count(*) FILTER (WHERE encounter_type = 'Outpatient') AS outpatient_visits,
                  ((sum(length_of_stay_days) * 20 + count(length_of_stay_days)) // (2 * nullif(count(length_of_stay_days), 0))) / 10.0 AS avg_los, sum(total_charges::DECIMAL(18, 2))::DOUBLE AS total_charges,
                  min(encounter_date) AS first_encounter_date, max(encounter_date) AS last_encounter_date
           FROM silver_encounters GROUP BY patient_id) e USING (patient_id)
LEFT JOIN (SELECT c.patient_id, count(*) AS total_claims, count(*) FILTER (WHERE c.claim_status = 'Denied') AS denied_claims,
                  sum(c.claim_amount::DECIMAL(18, 2))::DOUBLE AS total_billed, sum(c.paid_amount::DECIMAL(18, 2))::DOUBLE AS total_paid
           FROM silver_claims c SEMI JOIN silver_encounters e ON c.encounter_id = e.encounter_id GROUP BY c.patient_id) c USING (patient_id)
LEFT JOIN gold_population_health h USING (patient_id)
