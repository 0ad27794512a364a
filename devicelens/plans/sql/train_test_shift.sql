WITH devices AS (SELECT device_id, 1 AS train FROM train_devices UNION SELECT device_id, 0 FROM test_devices),
     sizes AS (SELECT sum(train) AS trains, sum(1 - train) AS tests FROM devices),
     first_brands AS (SELECT device_id, phone_brand, device_model FROM (
                        SELECT *, row_number() OVER (PARTITION BY device_id ORDER BY file_row_number) AS r
                        FROM (SELECT *, row_number() OVER () AS file_row_number FROM phone_brands)) WHERE r = 1),
     counts AS (SELECT device_id, count(DISTINCT event_id) AS events, count(DISTINCT app_id) AS apps
                FROM device_events LEFT JOIN app_events USING (event_id) GROUP BY 1),
     labels AS (SELECT DISTINCT device_id, label_id FROM devices JOIN device_events USING (device_id)
                JOIN app_events USING (event_id) JOIN app_labels USING (app_id)),
     cells AS (SELECT 'phone_brand' AS feature, phone_brand AS value, train FROM devices LEFT JOIN first_brands USING (device_id)
               UNION ALL SELECT 'device_model', device_model, train FROM devices LEFT JOIN first_brands USING (device_id)
               UNION ALL SELECT 'events', CAST(coalesce(events, 0) AS VARCHAR), train FROM devices LEFT JOIN counts USING (device_id)
               UNION ALL SELECT 'apps', CAST(coalesce(apps, 0) AS VARCHAR), train FROM devices LEFT JOIN counts USING (device_id)
               UNION ALL SELECT 'label=' || l.label_id, CASE WHEN u.device_id IS NULL THEN '0' ELSE '1' END, train
                         FROM devices d CROSS JOIN (SELECT DISTINCT label_id FROM labels) l
                         LEFT JOIN labels u ON u.device_id = d.device_id AND u.label_id = l.label_id),
     shares AS (SELECT feature, value, sum(train) AS a, sum(1 - train) AS b FROM cells GROUP BY 1, 2)
SELECT feature, count(*) FILTER (a > 0) AS train_values, count(*) FILTER (b > 0) AS test_values,
       CAST(coalesce(sum(b) FILTER (a = 0), 0) AS BIGINT) AS unseen_devices, sum(abs(a / trains - b / tests)) / 2 AS distance
FROM shares CROSS JOIN sizes GROUP BY feature
