SELECT event_id, app_id, is_active,
       count(*) OVER (PARTITION BY event_id) AS event_rows,
       CASE WHEN is_active = 1 THEN count(*) FILTER (WHERE is_active = 1) OVER (PARTITION BY event_id) END AS active_rows
FROM app_events
