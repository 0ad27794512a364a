SELECT CAST(position AS INTEGER) AS position, event_id, app_id, is_installed, is_active
FROM (SELECT *, row_number() OVER () AS position FROM app_events) WHERE position <= 5
