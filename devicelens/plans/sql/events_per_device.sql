SELECT device_id, CAST(count(DISTINCT event_id) AS BIGINT) AS events
FROM device_events GROUP BY device_id
