-- uses: valid_vital_events
SELECT e.*, a.as_of FROM valid_vital_events e, (SELECT max(event_time) AS as_of FROM valid_vital_events) a
WHERE e.event_time <= a.as_of
