WITH pairs AS (
  SELECT event_id, app_id, max(CASE WHEN is_installed = 1 THEN 1 ELSE 0 END) AS is_installed,
         max(CASE WHEN is_active = 1 THEN 1 ELSE 0 END) AS is_active
  FROM app_events GROUP BY event_id, app_id)
SELECT p.event_id, p.app_id, l.label_id, p.is_installed, p.is_active
FROM pairs p LEFT JOIN (SELECT DISTINCT app_id, label_id FROM app_labels) l USING (app_id)
