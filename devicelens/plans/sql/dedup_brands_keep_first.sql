SELECT device_id, phone_brand, device_model
FROM (SELECT *, row_number() OVER () AS _ord FROM phone_brands)
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY _ord) = 1
