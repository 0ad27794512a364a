WITH pairs AS (
  SELECT event_id, app_id, max(CASE WHEN is_installed = 1 THEN 1 ELSE 0 END) AS inst,
         max(CASE WHEN is_active = 1 THEN 1 ELSE 0 END) AS act
  FROM app_events GROUP BY event_id, app_id),
labels AS (SELECT DISTINCT app_id, label_id FROM app_labels),
expanded AS (
  SELECT p.event_id, p.inst, p.act, CASE WHEN c.game = 1 THEN 1 ELSE 0 END AS g
  FROM pairs p LEFT JOIN labels l USING (app_id) LEFT JOIN label_categories c ON l.label_id = c.label_id),
per_event AS (
  SELECT event_id, count(*) AS app_rows, sum(inst) AS installed_rows, sum(act) AS active_rows, sum(g) AS game_rows
  FROM expanded GROUP BY event_id),
events AS (SELECT DISTINCT event_id, device_id FROM device_events),
per_device AS (
  SELECT e.device_id, count(*) AS events, sum(coalesce(app_rows, 0)) AS app_rows,
         sum(coalesce(installed_rows, 0)) AS installed_rows, sum(coalesce(active_rows, 0)) AS active_rows,
         sum(coalesce(game_rows, 0)) AS game_rows
  FROM events e LEFT JOIN per_event p USING (event_id) GROUP BY e.device_id),
devices AS (SELECT device_id FROM train_devices UNION ALL SELECT device_id FROM test_devices)
SELECT d.device_id,
       CAST(coalesce(events, 0) AS BIGINT) AS events, CAST(coalesce(app_rows, 0) AS BIGINT) AS app_rows,
       CAST(coalesce(installed_rows, 0) AS BIGINT) AS installed_rows,
       CAST(coalesce(active_rows, 0) AS BIGINT) AS active_rows, CAST(coalesce(game_rows, 0) AS BIGINT) AS game_rows
FROM devices d LEFT JOIN per_device USING (device_id)
