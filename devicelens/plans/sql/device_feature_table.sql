WITH first AS (
  SELECT device_id, phone_brand, device_model
  FROM (SELECT *, row_number() OVER () AS _ord FROM phone_brands)
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY _ord) = 1),
b AS (SELECT value, row_number() OVER (ORDER BY value) - 1 AS code
      FROM (SELECT DISTINCT phone_brand AS value FROM first WHERE phone_brand IS NOT NULL)),
m AS (SELECT value, row_number() OVER (ORDER BY value) - 1 AS code
      FROM (SELECT DISTINCT device_model AS value FROM first WHERE device_model IS NOT NULL)),
pairs AS (SELECT DISTINCT event_id, app_id FROM app_events),
w AS (SELECT app_id, count(*) AS n FROM (SELECT DISTINCT app_id, label_id FROM app_labels) GROUP BY app_id),
per_event AS (SELECT p.event_id, sum(coalesce(w.n, 1)) AS app_rows FROM pairs p LEFT JOIN w USING (app_id) GROUP BY p.event_id),
per_device AS (
  SELECT e.device_id, count(*) AS event_count, sum(coalesce(p.app_rows, 0)) AS app_rows
  FROM (SELECT DISTINCT event_id, device_id FROM device_events) e LEFT JOIN per_event p USING (event_id)
  GROUP BY e.device_id),
devices AS (SELECT device_id, TRUE AS is_train, grp FROM train_devices
            UNION ALL SELECT device_id, FALSE, CAST(NULL AS VARCHAR) FROM test_devices)
SELECT d.device_id, d.is_train, d.grp, CAST(coalesce(b.code, -1) AS INTEGER) AS brand_code,
       CAST(coalesce(m.code, -1) AS INTEGER) AS model_code,
       CAST(u.event_count AS BIGINT) AS event_count, CAST(u.app_rows AS BIGINT) AS app_rows
FROM devices d LEFT JOIN first f USING (device_id)
LEFT JOIN b ON f.phone_brand = b.value LEFT JOIN m ON f.device_model = m.value
LEFT JOIN per_device u ON d.device_id = u.device_id
