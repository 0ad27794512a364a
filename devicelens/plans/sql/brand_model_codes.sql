WITH first AS (
  SELECT device_id, phone_brand, device_model
  FROM (SELECT *, row_number() OVER () AS _ord FROM phone_brands)
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY _ord) = 1),
tr AS (SELECT f.* FROM train_devices t JOIN first f USING (device_id)),
b AS (SELECT value, row_number() OVER (ORDER BY value) - 1 AS code
      FROM (SELECT DISTINCT phone_brand AS value FROM tr WHERE phone_brand IS NOT NULL)),
m AS (SELECT value, row_number() OVER (ORDER BY value) - 1 AS code
      FROM (SELECT DISTINCT phone_brand || device_model AS value FROM tr
            WHERE phone_brand IS NOT NULL AND device_model IS NOT NULL)),
devices AS (SELECT device_id FROM train_devices UNION ALL SELECT device_id FROM test_devices)
SELECT d.device_id, CAST(coalesce(b.code, -1) AS INTEGER) AS brand_code, CAST(coalesce(m.code, -1) AS INTEGER) AS model_code
FROM devices d LEFT JOIN first f USING (device_id)
LEFT JOIN b ON f.phone_brand = b.value
LEFT JOIN m ON f.phone_brand || f.device_model = m.value
