WITH first AS (
  SELECT device_id, phone_brand
  FROM (SELECT *, row_number() OVER () AS _ord FROM phone_brands)
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY _ord) = 1)
SELECT f.phone_brand, t.grp, CAST(count(*) AS BIGINT) AS devices
FROM train_devices t LEFT JOIN first f USING (device_id) GROUP BY f.phone_brand, t.grp
