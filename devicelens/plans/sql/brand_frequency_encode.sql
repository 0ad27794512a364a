WITH first AS (
  SELECT device_id, phone_brand
  FROM (SELECT *, row_number() OVER () AS _ord FROM phone_brands)
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY _ord) = 1),
freq AS (SELECT f.phone_brand, count(*) AS n FROM train_devices t JOIN first f USING (device_id)
         WHERE f.phone_brand IS NOT NULL GROUP BY f.phone_brand),
devices AS (SELECT device_id FROM train_devices UNION ALL SELECT device_id FROM test_devices)
SELECT d.device_id, CAST(coalesce(q.n, 0) AS BIGINT) AS brand_frequency
FROM devices d LEFT JOIN first f USING (device_id) LEFT JOIN freq q ON f.phone_brand = q.phone_brand
