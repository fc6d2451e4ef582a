-- uses: silver_conditions
SELECT patient_id, count(*) AS condition_count,
       coalesce(array_to_string(list_sort(list_distinct(list(condition_description))), '; '), '') AS conditions
FROM silver_conditions GROUP BY patient_id
