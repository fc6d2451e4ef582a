-- uses: silver_vitals
SELECT facility_name, department, readings, heart_rate_glitches, systolic_bp_glitches, diastolic_bp_glitches,
       temperature_f_glitches, respiratory_rate_glitches, spo2_percent_glitches, readings_with_glitch,
       ((readings_with_glitch * 20000 + readings) // (2 * readings)) / 100.0 AS glitch_pct
FROM (SELECT facility_name, department, count(*) AS readings,
             count(*) FILTER (WHERE heart_rate < 40 OR heart_rate > 180) AS heart_rate_glitches,
             count(*) FILTER (WHERE systolic_bp < 60 OR systolic_bp > 220) AS systolic_bp_glitches,
             count(*) FILTER (WHERE diastolic_bp < 40 OR diastolic_bp > 130) AS diastolic_bp_glitches,
             count(*) FILTER (WHERE temperature_f < 95 OR temperature_f > 106) AS temperature_f_glitches,
             count(*) FILTER (WHERE respiratory_rate < 8 OR respiratory_rate > 40) AS respiratory_rate_glitches,
             count(*) FILTER (WHERE spo2_percent < 70 OR spo2_percent > 100) AS spo2_percent_glitches,
             count(*) FILTER (WHERE heart_rate < 40 OR heart_rate > 180 OR systolic_bp < 60 OR systolic_bp > 220
                              OR diastolic_bp < 40 OR diastolic_bp > 130 OR temperature_f < 95 OR temperature_f > 106
                              OR respiratory_rate < 8 OR respiratory_rate > 40 OR spo2_percent < 70 OR spo2_percent > 100) AS readings_with_glitch
      FROM silver_vitals GROUP BY ALL)
