SELECT name, count(DISTINCT table_name) AS table_count, array_to_string(list_sort(list_distinct(list(table_name))), ', ') AS tables
FROM catalog_entries WHERE kind = 'column' GROUP BY name HAVING count(DISTINCT table_name) >= 2
