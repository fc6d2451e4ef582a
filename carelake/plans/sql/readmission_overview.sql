-- uses: gold_readmissions
SELECT count(*) AS index_stays, count(*) FILTER (WHERE was_readmitted) AS readmitted_stays,
       coalesce(CASE WHEN count(*) > 0 THEN
           ((count(*) FILTER (WHERE was_readmitted) * 2000 + count(*)) // (2 * count(*))) / 10.0 END, 0.0) AS readmission_rate_pct
FROM gold_readmissions
