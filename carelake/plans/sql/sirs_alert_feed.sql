-- uses: sirs_score, valid_vital_events
SELECT e.msg_id, e.patient_id, e.department, e.temperature_f, e.heart_rate, e.respiratory_rate,
       'SIRS ALERT: ' || coalesce(e.patient_id, 'NULL') || ' in ' || coalesce(e.department, 'NULL') || ' - Temp '
       || coalesce(e.temperature_f::VARCHAR, 'NULL') || 'F, HR ' || coalesce(e.heart_rate::VARCHAR, 'NULL')
       || ', RR ' || coalesce(e.respiratory_rate::VARCHAR, 'NULL') AS message
FROM valid_vital_events e JOIN sirs_score s USING (msg_id) WHERE s.criteria_met >= 2
