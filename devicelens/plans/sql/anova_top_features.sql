WITH tr AS (SELECT device_id, grp FROM train_devices),
events AS (SELECT DISTINCT event_id, device_id FROM device_events WHERE device_id IN (SELECT device_id FROM tr)),
x AS (SELECT e.device_id, l.label_id, count(*) AS x
      FROM events e JOIN (SELECT DISTINCT event_id, app_id FROM app_events) p USING (event_id)
      JOIN (SELECT DISTINCT app_id, label_id FROM app_labels) l USING (app_id) GROUP BY ALL),
n AS (SELECT count(*) AS N, count(DISTINCT grp) AS G FROM tr),
ng AS (SELECT grp, count(*) AS n_g FROM tr GROUP BY grp),
s AS (SELECT x.label_id, tr.grp, sum(x.x) AS s1, sum(x.x * x.x) AS s2 FROM x JOIN tr USING (device_id) GROUP BY ALL),
per AS (SELECT s.label_id, s.s1, ng.n_g, ng.n_g * s.s2 - s.s1 * s.s1 AS num FROM s JOIN ng USING (grp)),
f AS (SELECT label_id,
             ((sum(s1 * s1 / n_g) - sum(s1) * sum(s1) / max(n.N)) / (max(n.G) - 1))
             / (sum(num / n_g) / (max(n.N) - max(n.G))) AS f_score,
             max(CASE WHEN num <> 0 THEN 1 ELSE 0 END) AS has_within
      FROM per, n GROUP BY label_id)
SELECT CAST(row_number() OVER (ORDER BY round(f_score, 9) DESC, label_id) AS INTEGER) AS rank, label_id, f_score
FROM f WHERE has_within = 1 ORDER BY round(f_score, 9) DESC, label_id LIMIT 10
