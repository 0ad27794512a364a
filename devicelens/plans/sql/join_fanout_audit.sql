WITH s1 AS (SELECT t.device_id, e.event_id FROM train_devices t LEFT JOIN device_events e USING (device_id)),
s2 AS (SELECT s1.event_id FROM s1 LEFT JOIN phone_brands b USING (device_id)),
s3 AS (SELECT a.app_id FROM s2 LEFT JOIN app_events a USING (event_id)),
s4 AS (SELECT l.label_id FROM s3 LEFT JOIN app_labels l USING (app_id)),
s5 AS (SELECT 1 FROM s4 LEFT JOIN label_categories c USING (label_id))
SELECT 1 AS step, 'device_events' AS joined_table, (SELECT count(*) FROM train_devices) AS rows_before, (SELECT count(*) FROM s1) AS rows_after
UNION ALL SELECT 2, 'phone_brands', (SELECT count(*) FROM s1), (SELECT count(*) FROM s2)
UNION ALL SELECT 3, 'app_events', (SELECT count(*) FROM s2), (SELECT count(*) FROM s3)
UNION ALL SELECT 4, 'app_labels', (SELECT count(*) FROM s3), (SELECT count(*) FROM s4)
UNION ALL SELECT 5, 'label_categories', (SELECT count(*) FROM s4), (SELECT count(*) FROM s5)
