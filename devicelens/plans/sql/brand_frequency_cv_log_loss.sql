WITH o AS (SELECT *, row_number() OVER () AS _ord FROM train_devices),
folds AS (SELECT device_id, grp, CASE WHEN row_number() OVER (PARTITION BY grp ORDER BY _ord)
                 <= ceil(count(*) OVER (PARTITION BY grp) / 2.0) THEN 0 ELSE 1 END AS fold FROM o),
first AS (
  SELECT device_id, phone_brand
  FROM (SELECT *, row_number() OVER () AS _ord FROM phone_brands)
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY _ord) = 1),
d AS (SELECT f.device_id, f.grp, f.fold, b.phone_brand FROM folds f LEFT JOIN first b USING (device_id)),
k AS (SELECT count(DISTINCT grp) AS k FROM train_devices),
nbc AS (SELECT fold, phone_brand, grp, count(*) AS n FROM d WHERE phone_brand IS NOT NULL GROUP BY ALL),
nb AS (SELECT fold, phone_brand, count(*) AS n FROM d WHERE phone_brand IS NOT NULL GROUP BY ALL),
scored AS (
  SELECT d.fold, (coalesce(nbc.n, 0) + 1.0) / (coalesce(nb.n, 0) + k.k) AS p
  FROM d CROSS JOIN k
  LEFT JOIN nbc ON nbc.fold = 1 - d.fold AND nbc.phone_brand = d.phone_brand AND nbc.grp = d.grp
  LEFT JOIN nb ON nb.fold = 1 - d.fold AND nb.phone_brand = d.phone_brand)
SELECT CAST(fold AS INTEGER) AS fold, CAST(count(*) AS BIGINT) AS devices,
       avg(-ln(least(greatest(p, 1e-15), 1 - 1e-15))) AS log_loss
FROM scored GROUP BY fold
