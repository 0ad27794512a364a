WITH devices AS (SELECT device_id FROM train_devices UNION SELECT device_id FROM test_devices),
events AS (SELECT DISTINCT event_id, device_id FROM device_events WHERE device_id IN (SELECT device_id FROM devices)),
pairs AS (SELECT DISTINCT event_id, app_id FROM app_events),
labels AS (SELECT DISTINCT app_id, label_id FROM app_labels)
SELECT e.device_id, l.label_id, CAST(count(*) AS BIGINT) AS n
FROM events e JOIN pairs p USING (event_id) JOIN labels l USING (app_id)
GROUP BY e.device_id, l.label_id
