WITH pairs AS (SELECT DISTINCT event_id, app_id FROM app_events),
w AS (SELECT app_id, count(*) AS n FROM (SELECT DISTINCT app_id, label_id FROM app_labels) GROUP BY app_id),
per_event AS (SELECT p.event_id, sum(coalesce(w.n, 1)) AS app_rows FROM pairs p LEFT JOIN w USING (app_id) GROUP BY p.event_id),
events AS (SELECT DISTINCT event_id, device_id, event_time FROM device_events),
totals AS (
  SELECT e.device_id, count(*) AS device_events, sum(coalesce(p.app_rows, 0)) AS device_app_rows
  FROM (SELECT DISTINCT event_id, device_id FROM device_events) e LEFT JOIN per_event p USING (event_id)
  GROUP BY e.device_id)
SELECT e.event_id, e.device_id, e.event_time, CAST(t.device_events AS BIGINT) AS device_events,
       CAST(t.device_app_rows AS BIGINT) AS device_app_rows
FROM events e LEFT JOIN totals t USING (device_id)
