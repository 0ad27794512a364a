WITH apps AS (SELECT event_id, count(DISTINCT app_id) AS apps FROM app_events GROUP BY event_id),
top AS (SELECT event_id, apps, row_number() OVER (ORDER BY apps DESC, event_id) AS rank FROM apps)
SELECT CAST(t.rank AS INTEGER) AS rank, t.event_id, d.device_id, CAST(t.apps AS BIGINT) AS apps
FROM top t LEFT JOIN (SELECT DISTINCT event_id, device_id FROM device_events) d USING (event_id)
WHERE t.rank <= 20
