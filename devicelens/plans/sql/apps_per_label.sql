SELECT l.label_id, CAST(count(*) AS BIGINT) AS app_event_rows, CAST(count(DISTINCT p.app_id) AS BIGINT) AS apps
FROM (SELECT DISTINCT event_id, app_id FROM app_events) p
JOIN (SELECT DISTINCT app_id, label_id FROM app_labels) l USING (app_id)
GROUP BY l.label_id
