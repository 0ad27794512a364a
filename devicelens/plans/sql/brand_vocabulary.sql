WITH first AS (
  SELECT device_id, phone_brand, device_model
  FROM (SELECT *, row_number() OVER () AS _ord FROM phone_brands)
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY _ord) = 1),
tr AS (SELECT f.* FROM train_devices t JOIN first f USING (device_id)),
b AS (SELECT DISTINCT phone_brand AS value FROM tr WHERE phone_brand IS NOT NULL),
m AS (SELECT DISTINCT phone_brand || device_model AS value FROM tr WHERE phone_brand IS NOT NULL AND device_model IS NOT NULL)
SELECT 'brand' AS vocabulary, value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) AS code FROM b
UNION ALL
SELECT 'model', value, CAST(row_number() OVER (ORDER BY value) - 1 AS INTEGER) FROM m
