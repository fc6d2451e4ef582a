SELECT msg_id, received_at::TIMESTAMP AS received_at, value,
       json_extract_string(value, '$.patient_id') AS patient_id,
       CASE WHEN json_type(value, '$.facility_name') = 'VARCHAR' THEN json_extract_string(value, '$.facility_name') END AS facility_name,
       CASE WHEN json_type(value, '$.department') = 'VARCHAR' THEN json_extract_string(value, '$.department') END AS department,
       CASE WHEN json_type(value, '$.condition') = 'VARCHAR' THEN json_extract_string(value, '$.condition') END AS condition,
       (json_extract_string(value, '$.timestamp')::TIMESTAMPTZ AT TIME ZONE 'UTC') AS event_time,
       CASE WHEN json_type(value, '$.heart_rate') IN ('BIGINT', 'UBIGINT') THEN json_extract(value, '$.heart_rate')::INTEGER END AS heart_rate,
       CASE WHEN json_type(value, '$.systolic_bp') IN ('BIGINT', 'UBIGINT') THEN json_extract(value, '$.systolic_bp')::INTEGER END AS systolic_bp,
       CASE WHEN json_type(value, '$.diastolic_bp') IN ('BIGINT', 'UBIGINT') THEN json_extract(value, '$.diastolic_bp')::INTEGER END AS diastolic_bp,
       CASE WHEN json_type(value, '$.temperature_f') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(value, '$.temperature_f')::DOUBLE END AS temperature_f,
       CASE WHEN json_type(value, '$.respiratory_rate') IN ('BIGINT', 'UBIGINT') THEN json_extract(value, '$.respiratory_rate')::INTEGER END AS respiratory_rate,
       CASE WHEN json_type(value, '$.spo2_percent') IN ('BIGINT', 'UBIGINT') THEN json_extract(value, '$.spo2_percent')::INTEGER END AS spo2_percent,
       CASE WHEN json_type(value, '$.pain_level') IN ('BIGINT', 'UBIGINT') THEN json_extract(value, '$.pain_level')::INTEGER END AS pain_level,
       CASE WHEN json_type(value, '$.sirs_criteria_met') IN ('BIGINT', 'UBIGINT') THEN json_extract(value, '$.sirs_criteria_met')::INTEGER END AS sirs_criteria_met,
       CASE WHEN json_type(value, '$.sirs_alert') = 'BOOLEAN' THEN json_extract(value, '$.sirs_alert')::BOOLEAN END AS sirs_alert
FROM vital_messages
WHERE json_valid(value) AND json_type(value) = 'OBJECT'
  AND json_type(value, '$.patient_id') = 'VARCHAR' AND length(json_extract_string(value, '$.patient_id')) > 0
  AND json_type(value, '$.timestamp') = 'VARCHAR'
  AND regexp_full_match(json_extract_string(value, '$.timestamp'), '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?Z')
