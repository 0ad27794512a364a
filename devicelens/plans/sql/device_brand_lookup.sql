WITH first AS (
  SELECT device_id, phone_brand, device_model
  FROM (SELECT *, row_number() OVER () AS _ord FROM phone_brands)
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY _ord) = 1),
devices AS (SELECT device_id, TRUE AS is_train FROM train_devices UNION ALL SELECT device_id, FALSE FROM test_devices)
SELECT d.device_id, d.is_train, f.phone_brand, f.device_model FROM devices d LEFT JOIN first f USING (device_id)
