-- uses: gold_readmissions
SELECT CASE GROUPING(index_diagnosis, index_facility, index_disposition) WHEN 7 THEN 'overall' WHEN 3 THEN 'diagnosis'
            WHEN 5 THEN 'facility' ELSE 'disposition' END AS dimension,
       CASE GROUPING(index_diagnosis, index_facility, index_disposition) WHEN 3 THEN index_diagnosis
            WHEN 5 THEN index_facility WHEN 6 THEN index_disposition END AS member,
       count(*) AS total_index_admissions, count(*) FILTER (WHERE was_readmitted) AS total_readmissions,
       (count(*) FILTER (WHERE was_readmitted))::DOUBLE / count(*) AS readmission_rate
FROM gold_readmissions
GROUP BY GROUPING SETS ((), (index_diagnosis), (index_facility), (index_disposition))
