WITH first AS (
  SELECT device_id, phone_brand
  FROM (SELECT *, row_number() OVER () AS _ord FROM phone_brands)
  QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY _ord) = 1),
tr AS (SELECT t.grp, f.phone_brand FROM train_devices t JOIN first f USING (device_id) WHERE f.phone_brand IS NOT NULL),
nb AS (SELECT phone_brand, count(*) AS n FROM tr GROUP BY phone_brand),
nbc AS (SELECT phone_brand, grp, count(*) AS n FROM tr GROUP BY ALL)
SELECT t.device_id,
       (coalesce((SELECT n FROM nbc WHERE nbc.phone_brand = f.phone_brand AND grp = 'F-24'), 0) + 1.0)
         / (coalesce((SELECT n FROM nb WHERE nb.phone_brand = f.phone_brand), 0) + 10) AS f_24,
       (coalesce((SELECT n FROM nbc WHERE nbc.phone_brand = f.phone_brand AND grp = 'F25-29'), 0) + 1.0)
         / (coalesce((SELECT n FROM nb WHERE nb.phone_brand = f.phone_brand), 0) + 10) AS f25_29,
       (coalesce((SELECT n FROM nbc WHERE nbc.phone_brand = f.phone_brand AND grp = 'F30-35'), 0) + 1.0)
         / (coalesce((SELECT n FROM nb WHERE nb.phone_brand = f.phone_brand), 0) + 10) AS f30_35,
       (coalesce((SELECT n FROM nbc WHERE nbc.phone_brand = f.phone_brand AND grp = 'F36-44'), 0) + 1.0)
         / (coalesce((SELECT n FROM nb WHERE nb.phone_brand = f.phone_brand), 0) + 10) AS f36_44,
       (coalesce((SELECT n FROM nbc WHERE nbc.phone_brand = f.phone_brand AND grp = 'F45+'), 0) + 1.0)
         / (coalesce((SELECT n FROM nb WHERE nb.phone_brand = f.phone_brand), 0) + 10) AS f45_up,
       (coalesce((SELECT n FROM nbc WHERE nbc.phone_brand = f.phone_brand AND grp = 'M-24'), 0) + 1.0)
         / (coalesce((SELECT n FROM nb WHERE nb.phone_brand = f.phone_brand), 0) + 10) AS m_24,
       (coalesce((SELECT n FROM nbc WHERE nbc.phone_brand = f.phone_brand AND grp = 'M25-29'), 0) + 1.0)
         / (coalesce((SELECT n FROM nb WHERE nb.phone_brand = f.phone_brand), 0) + 10) AS m25_29,
       (coalesce((SELECT n FROM nbc WHERE nbc.phone_brand = f.phone_brand AND grp = 'M30-35'), 0) + 1.0)
         / (coalesce((SELECT n FROM nb WHERE nb.phone_brand = f.phone_brand), 0) + 10) AS m30_35,
       (coalesce((SELECT n FROM nbc WHERE nbc.phone_brand = f.phone_brand AND grp = 'M36-44'), 0) + 1.0)
         / (coalesce((SELECT n FROM nb WHERE nb.phone_brand = f.phone_brand), 0) + 10) AS m36_44,
       (coalesce((SELECT n FROM nbc WHERE nbc.phone_brand = f.phone_brand AND grp = 'M45+'), 0) + 1.0)
         / (coalesce((SELECT n FROM nb WHERE nb.phone_brand = f.phone_brand), 0) + 10) AS m45_up
FROM submission_template t LEFT JOIN first f USING (device_id)
