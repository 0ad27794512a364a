WITH listed AS (SELECT device_id FROM train_devices UNION SELECT device_id FROM test_devices)
SELECT 'device_events.device_id' AS relation, (SELECT count(*) FROM device_events) AS checked_rows,
       (SELECT count(*) FROM device_events WHERE device_id NOT IN (SELECT device_id FROM listed)) AS orphan_rows
UNION ALL SELECT 'phone_brands.device_id', (SELECT count(*) FROM phone_brands),
       (SELECT count(*) FROM phone_brands WHERE device_id NOT IN (SELECT device_id FROM listed))
UNION ALL SELECT 'devices.phone_brands', (SELECT count(*) FROM listed),
       (SELECT count(*) FROM listed WHERE device_id NOT IN (SELECT device_id FROM phone_brands))
UNION ALL SELECT 'app_events.event_id', (SELECT count(*) FROM app_events),
       (SELECT count(*) FROM app_events WHERE event_id NOT IN (SELECT event_id FROM device_events))
UNION ALL SELECT 'app_events.app_id', (SELECT count(*) FROM app_events),
       (SELECT count(*) FROM app_events WHERE app_id NOT IN (SELECT app_id FROM app_labels))
UNION ALL SELECT 'app_labels.label_id', (SELECT count(*) FROM app_labels),
       (SELECT count(*) FROM app_labels WHERE label_id NOT IN (SELECT label_id FROM label_categories))
UNION ALL SELECT 'train_devices.test_devices', (SELECT count(*) FROM train_devices),
       (SELECT count(*) FROM train_devices WHERE device_id IN (SELECT device_id FROM test_devices))
UNION ALL SELECT 'submission_template.test_devices',
       (SELECT count(*) FROM submission_template) + (SELECT count(*) FROM test_devices),
       (SELECT count(*) FROM submission_template WHERE device_id NOT IN (SELECT device_id FROM test_devices))
       + (SELECT count(*) FROM test_devices WHERE device_id NOT IN (SELECT device_id FROM submission_template))
