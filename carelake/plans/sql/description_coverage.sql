SELECT coalesce(kind, 'all') AS kind, count(*) AS objects, count(*) FILTER (WHERE described) AS described,
       ((count(*) FILTER (WHERE described) * 2000 + count(*)) // (2 * count(*))) / 10.0 AS coverage_pct,
       CASE WHEN count(*) FILTER (WHERE described) = count(*) THEN 'complete'
            WHEN count(*) FILTER (WHERE described) * 100 >= count(*) * 80 THEN 'good' ELSE 'needs work' END AS band,
       coalesce(string_agg(CASE WHEN NOT described THEN table_name || '.' || name END, ', '
                           ORDER BY CASE WHEN NOT described THEN table_name || '.' || name END), '') AS undescribed
FROM (SELECT DISTINCT ON (kind, table_name, name) *,
             description IS NOT NULL AND regexp_replace(description, '^\s+|\s+$', '', 'g') <> '' AS described
      FROM catalog_entries)
GROUP BY ROLLUP (kind)
