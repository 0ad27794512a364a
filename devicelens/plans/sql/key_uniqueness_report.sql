SELECT 'train_devices' AS table_name, 'device_id' AS key_columns, (SELECT count(*) FROM train_devices) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT device_id FROM train_devices)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT device_id FROM train_devices GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM train_devices)) AS distinct_rows
UNION ALL SELECT 'test_devices', 'device_id', (SELECT count(*) FROM test_devices),
       (SELECT count(*) FROM (SELECT DISTINCT device_id FROM test_devices)),
       (SELECT count(*) FROM (SELECT device_id FROM test_devices GROUP BY ALL HAVING count(*) > 1)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM test_devices))
UNION ALL SELECT 'submission_template', 'device_id', (SELECT count(*) FROM submission_template),
       (SELECT count(*) FROM (SELECT DISTINCT device_id FROM submission_template)),
       (SELECT count(*) FROM (SELECT device_id FROM submission_template GROUP BY ALL HAVING count(*) > 1)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM submission_template))
UNION ALL SELECT 'phone_brands', 'device_id', (SELECT count(*) FROM phone_brands),
       (SELECT count(*) FROM (SELECT DISTINCT device_id FROM phone_brands)),
       (SELECT count(*) FROM (SELECT device_id FROM phone_brands GROUP BY ALL HAVING count(*) > 1)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM phone_brands))
UNION ALL SELECT 'device_events', 'event_id', (SELECT count(*) FROM device_events),
       (SELECT count(*) FROM (SELECT DISTINCT event_id FROM device_events)),
       (SELECT count(*) FROM (SELECT event_id FROM device_events GROUP BY ALL HAVING count(*) > 1)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM device_events))
UNION ALL SELECT 'app_events', 'event_id,app_id', (SELECT count(*) FROM app_events),
       (SELECT count(*) FROM (SELECT DISTINCT event_id, app_id FROM app_events)),
       (SELECT count(*) FROM (SELECT event_id, app_id FROM app_events GROUP BY ALL HAVING count(*) > 1)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM app_events))
UNION ALL SELECT 'app_labels', 'app_id,label_id', (SELECT count(*) FROM app_labels),
       (SELECT count(*) FROM (SELECT DISTINCT app_id, label_id FROM app_labels)),
       (SELECT count(*) FROM (SELECT app_id, label_id FROM app_labels GROUP BY ALL HAVING count(*) > 1)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM app_labels))
UNION ALL SELECT 'label_categories', 'label_id', (SELECT count(*) FROM label_categories),
       (SELECT count(*) FROM (SELECT DISTINCT label_id FROM label_categories)),
       (SELECT count(*) FROM (SELECT label_id FROM label_categories GROUP BY ALL HAVING count(*) > 1)),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM label_categories))
