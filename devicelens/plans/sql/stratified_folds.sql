WITH o AS (SELECT *, row_number() OVER () AS _ord FROM train_devices),
r AS (SELECT device_id, grp, row_number() OVER (PARTITION BY grp ORDER BY _ord) AS rk,
             count(*) OVER (PARTITION BY grp) AS n FROM o)
SELECT device_id, grp, CAST(CASE WHEN rk <= ceil(n / 2.0) THEN 0 ELSE 1 END AS INTEGER) AS fold FROM r
