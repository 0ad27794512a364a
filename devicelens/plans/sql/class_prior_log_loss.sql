WITH c AS (SELECT grp, count(*) AS n FROM train_devices GROUP BY grp),
t AS (SELECT sum(n) AS total FROM c)
SELECT CAST(t.total AS BIGINT) AS devices, -sum(c.n * ln(c.n / t.total)) / t.total AS log_loss
FROM c, t GROUP BY t.total
