SELECT grp, CAST(row_number() OVER (ORDER BY grp) - 1 AS INTEGER) AS class_code,
       CAST(count(*) AS BIGINT) AS devices, count(*) / sum(count(*)) OVER () AS share
FROM train_devices GROUP BY grp
