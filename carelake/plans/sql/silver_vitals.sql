SELECT vital_id, patient_id, encounter_id, facility_name, department,
       CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS "timestamp",
       heart_rate::INTEGER AS heart_rate, systolic_bp::INTEGER AS systolic_bp, diastolic_bp::INTEGER AS diastolic_bp,
       temperature_f::DOUBLE AS temperature_f, respiratory_rate::INTEGER AS respiratory_rate,
       spo2_percent::INTEGER AS spo2_percent, pain_level::INTEGER AS pain_level,
       (temperature_f > 100.4 OR temperature_f < 96.8) AND heart_rate > 90 AND respiratory_rate > 20 AS is_sirs_positive,
       (CASE WHEN temperature_f > 100.4 OR temperature_f < 96.8 THEN 1 ELSE 0 END + CASE WHEN heart_rate > 90 THEN 1 ELSE 0 END
        + CASE WHEN respiratory_rate > 20 THEN 1 ELSE 0 END)::INTEGER AS sirs_criteria_met,
       (CASE WHEN temperature_f > 100.4 OR temperature_f < 96.8 THEN 1 ELSE 0 END + CASE WHEN heart_rate > 90 THEN 1 ELSE 0 END
        + CASE WHEN respiratory_rate > 20 THEN 1 ELSE 0 END) >= 2 AS sirs_alert
FROM (SELECT DISTINCT ON (vital_id) * FROM vitals)
