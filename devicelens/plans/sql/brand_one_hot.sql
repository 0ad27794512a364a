WITH first AS (
  SELECT device_id, phone_brand, device_model
  FROM (SELECT *, row_number() OVER () AS _ord FROM phone_brands)
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY _ord) = 1),
tr AS (SELECT f.* FROM train_devices t JOIN first f USING (device_id)),
b AS (SELECT value, row_number() OVER (ORDER BY value) - 1 AS code
      FROM (SELECT DISTINCT phone_brand AS value FROM tr WHERE phone_brand IS NOT NULL)),
m AS (SELECT value, row_number() OVER (ORDER BY value) - 1 AS code
      FROM (SELECT DISTINCT device_model AS value FROM tr WHERE device_model IS NOT NULL)),
sizes AS (SELECT (SELECT count(*) FROM b) AS nb, (SELECT count(*) FROM m) AS nm),
devices AS (SELECT device_id FROM train_devices UNION ALL SELECT device_id FROM test_devices)
SELECT d.device_id, CAST(sizes.nb + sizes.nm AS INTEGER) AS width,
       CAST(list_filter([b.code, m.code + sizes.nb], lambda x: x IS NOT NULL) AS INTEGER[]) AS active
FROM devices d CROSS JOIN sizes LEFT JOIN first f USING (device_id)
LEFT JOIN b ON f.phone_brand = b.value LEFT JOIN m ON f.device_model = m.value
