-- uses: valid_vital_events
SELECT msg_id, patient_id, c AS criteria_met, c >= 2 AS sirs_alert, sirs_criteria_met AS recorded_criteria_met,
       coalesce(c = sirs_criteria_met, false) AS matches_record
FROM (SELECT *, (CASE WHEN temperature_f > 100.4 OR temperature_f < 96.8 THEN 1 ELSE 0 END
               + CASE WHEN heart_rate > 90 THEN 1 ELSE 0 END + CASE WHEN respiratory_rate > 20 THEN 1 ELSE 0 END)::INTEGER AS c
      FROM valid_vital_events)
