SELECT l.app_id, l.label_id, c.category, c.game
FROM (SELECT DISTINCT app_id, label_id FROM app_labels) l LEFT JOIN label_categories c USING (label_id)
