-- uses: gold_readmissions, gold_financial, gold_population_health, gold_ed_utilization, silver_encounters, silver_patients
SELECT n.check_name, count(o.check_name) AS orphan_count,
       coalesce(string_agg(coalesce(o.k, 'NULL'), ',' ORDER BY o.k NULLS FIRST) FILTER (WHERE o.check_name IS NOT NULL), '') AS orphans
FROM (VALUES ('readmissions_encounter'), ('financial_encounter'), ('population_health_patient'),
             ('ed_utilization_patient'), ('readmissions_patient')) n(check_name)
LEFT JOIN (
    SELECT 'readmissions_encounter' AS check_name, k FROM (SELECT DISTINCT index_encounter_id AS k FROM gold_readmissions) c
    WHERE NOT EXISTS (SELECT 1 FROM silver_encounters p WHERE p.encounter_id IS NOT DISTINCT FROM c.k)
    UNION ALL
    SELECT 'financial_encounter', k FROM (SELECT DISTINCT encounter_id AS k FROM gold_financial) c
    WHERE NOT EXISTS (SELECT 1 FROM silver_encounters p WHERE p.encounter_id IS NOT DISTINCT FROM c.k)
    UNION ALL
    SELECT 'population_health_patient', k FROM (SELECT DISTINCT patient_id AS k FROM gold_population_health) c
    WHERE NOT EXISTS (SELECT 1 FROM silver_patients p WHERE p.patient_id IS NOT DISTINCT FROM c.k)
    UNION ALL
    SELECT 'ed_utilization_patient', k FROM (SELECT DISTINCT patient_id AS k FROM gold_ed_utilization) c
    WHERE NOT EXISTS (SELECT 1 FROM silver_patients p WHERE p.patient_id IS NOT DISTINCT FROM c.k)
    UNION ALL
    SELECT 'readmissions_patient', k FROM (SELECT DISTINCT patient_id AS k FROM gold_readmissions) c
    WHERE NOT EXISTS (SELECT 1 FROM silver_patients p WHERE p.patient_id IS NOT DISTINCT FROM c.k)
) o ON o.check_name = n.check_name
GROUP BY n.check_name
