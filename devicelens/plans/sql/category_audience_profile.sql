WITH used AS (SELECT DISTINCT d.device_id, d.grp, lower(trim(c.category)) AS category
              FROM train_devices d JOIN device_events USING (device_id) JOIN app_events USING (event_id)
              JOIN app_labels USING (app_id) JOIN label_categories c USING (label_id) WHERE trim(c.category) <> ''),
     counts AS (SELECT category, grp, count(*) AS devices FROM used GROUP BY 1, 2),
     shares AS (SELECT *, devices / sum(devices) OVER (PARTITION BY category) AS share FROM counts)
SELECT category, grp, devices, share, share / (usual.n / (SELECT count(*) FROM train_devices)) AS lift
FROM shares JOIN (SELECT grp, count(*) AS n FROM train_devices GROUP BY 1) usual USING (grp)
