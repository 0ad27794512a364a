WITH devices AS (SELECT device_id FROM train_devices UNION SELECT device_id FROM test_devices),
     events AS (SELECT DISTINCT event_id, device_id, event_time, longitude, latitude FROM device_events),
     times AS (SELECT device_id, count(*) AS events, count(DISTINCT CAST(event_time AS DATE)) AS active_days FROM events GROUP BY 1),
     hours AS (SELECT device_id, list(coalesce(n, 0) ORDER BY h) AS hourly_events
               FROM devices CROSS JOIN range(24) AS r(h)
               LEFT JOIN (SELECT device_id, hour(event_time) AS h, count(*) AS n FROM events GROUP BY 1, 2) USING (device_id, h)
               GROUP BY 1),
     places AS (SELECT device_id, longitude, latitude, count(*) AS n FROM events
                WHERE longitude IS NOT NULL AND latitude IS NOT NULL AND (longitude <> 0 OR latitude <> 0) GROUP BY 1, 2, 3),
     ranked AS (SELECT *, count(*) OVER (PARTITION BY device_id) AS places,
                       row_number() OVER (PARTITION BY device_id ORDER BY n DESC, longitude, latitude) AS r FROM places)
SELECT device_id, coalesce(events, 0) AS events, coalesce(active_days, 0) AS active_days, hourly_events,
       coalesce(places, 0) AS places, longitude AS main_longitude, latitude AS main_latitude, coalesce(n, 0) AS main_events
FROM devices JOIN hours USING (device_id) LEFT JOIN times USING (device_id)
LEFT JOIN (SELECT * FROM ranked WHERE r = 1) USING (device_id)
