WITH devices AS (
  SELECT device_id, TRUE AS is_train FROM train_devices
  UNION ALL SELECT device_id, FALSE FROM test_devices),
counts AS (SELECT device_id, count(DISTINCT event_id) AS n FROM device_events GROUP BY device_id)
SELECT d.device_id, d.is_train, CAST(coalesce(c.n, 0) AS BIGINT) AS event_count
FROM devices d LEFT JOIN counts c USING (device_id)
