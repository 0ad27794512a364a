WITH first AS (
  SELECT device_id, phone_brand, device_model
  FROM (SELECT *, row_number() OVER () AS _ord FROM phone_brands)
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY _ord) = 1),
counts AS (SELECT device_id, count(DISTINCT event_id) AS n FROM device_events GROUP BY device_id)
SELECT t.device_id, f.phone_brand, f.device_model, CAST(coalesce(c.n, 0) AS BIGINT) AS event_count
FROM test_devices t LEFT JOIN first f USING (device_id) LEFT JOIN counts c USING (device_id)
