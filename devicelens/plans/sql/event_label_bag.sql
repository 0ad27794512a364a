SELECT p.event_id, l.label_id, CAST(count(*) AS BIGINT) AS n
FROM (SELECT DISTINCT event_id, app_id FROM app_events) p
JOIN (SELECT DISTINCT app_id, label_id FROM app_labels) l USING (app_id)
GROUP BY p.event_id, l.label_id
