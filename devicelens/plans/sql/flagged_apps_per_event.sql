WITH pairs AS (
  SELECT event_id, app_id, max(CASE WHEN is_installed = 1 THEN 1 ELSE 0 END) AS inst,
         max(CASE WHEN is_active = 1 THEN 1 ELSE 0 END) AS act
  FROM app_events GROUP BY event_id, app_id),
labels AS (SELECT DISTINCT app_id, label_id FROM app_labels),
expanded AS (
  SELECT p.event_id, p.inst, p.act, l.label_id, c.game
  FROM pairs p LEFT JOIN labels l USING (app_id) LEFT JOIN label_categories c ON l.label_id = c.label_id)
SELECT event_id,
       CAST(sum(inst) AS BIGINT) AS installed_rows,
       CAST(sum(act) AS BIGINT) AS active_rows,
       CAST(sum(CASE WHEN game = 1 THEN 1 ELSE 0 END) AS BIGINT) AS game_rows
FROM expanded GROUP BY event_id
