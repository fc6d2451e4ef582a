SELECT source, hour, count(*) AS messages, count(*) FILTER (WHERE msg_id <> first_id) AS redeliveries,
       ((count(*) FILTER (WHERE msg_id <> first_id) * 20000 + count(*)) // (2 * count(*))) / 100.0 AS redelivery_pct
FROM (SELECT source, msg_id, date_trunc('hour', received_at::TIMESTAMPTZ AT TIME ZONE 'UTC') AS hour,
             min(msg_id) OVER (PARTITION BY value) AS first_id
      FROM vital_messages)
GROUP BY source, hour
