SELECT table_name, column_name, null_count::BIGINT AS null_count,
       ((null_count * 2000 + n) // (2 * n)) / 10.0 AS null_pct,
       CASE WHEN ((null_count * 2000 + n) // (2 * n)) / 10.0 > 20 THEN 'red'
            WHEN ((null_count * 2000 + n) // (2 * n)) / 10.0 > 5 THEN 'yellow' ELSE 'green' END AS status
FROM (
    SELECT 'patients' AS table_name, column_name, null_count, (SELECT count(*) FROM patients) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM patients) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
    UNION ALL
    SELECT 'encounters' AS table_name, column_name, null_count, (SELECT count(*) FROM encounters) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM encounters) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
    UNION ALL
    SELECT 'conditions' AS table_name, column_name, null_count, (SELECT count(*) FROM conditions) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM conditions) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
    UNION ALL
    SELECT 'medications' AS table_name, column_name, null_count, (SELECT count(*) FROM medications) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM medications) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
    UNION ALL
    SELECT 'vitals' AS table_name, column_name, null_count, (SELECT count(*) FROM vitals) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM vitals) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
    UNION ALL
    SELECT 'clinical_notes' AS table_name, column_name, null_count, (SELECT count(*) FROM clinical_notes) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM clinical_notes) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
    UNION ALL
    SELECT 'claims' AS table_name, column_name, null_count, (SELECT count(*) FROM claims) AS n
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM claims) ON COLUMNS(*) INTO NAME column_name VALUE null_count)
)
WHERE null_count > 0
