-- uses: gold_readmissions
SELECT index_facility AS facility, index_diagnosis_code, index_diagnosis,
       count(*) FILTER (WHERE was_readmitted) AS readmissions, count(*) AS index_stays
FROM gold_readmissions
WHERE index_facility = (SELECT index_facility FROM gold_readmissions GROUP BY index_facility
                        ORDER BY (count(*) FILTER (WHERE was_readmitted))::DOUBLE / count(*) DESC NULLS LAST, index_facility ASC NULLS LAST LIMIT 1)
GROUP BY ALL
ORDER BY readmissions DESC, index_stays DESC, index_diagnosis_code ASC NULLS LAST, index_diagnosis ASC NULLS LAST
LIMIT 5
