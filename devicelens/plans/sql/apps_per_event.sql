WITH pairs AS (SELECT DISTINCT event_id, app_id FROM app_events),
w AS (SELECT app_id, count(*) AS n FROM (SELECT DISTINCT app_id, label_id FROM app_labels) GROUP BY app_id)
SELECT p.event_id, CAST(count(*) AS BIGINT) AS apps, CAST(sum(coalesce(w.n, 1)) AS BIGINT) AS app_rows
FROM pairs p LEFT JOIN w USING (app_id) GROUP BY p.event_id
