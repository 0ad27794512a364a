SELECT t.gender, t.age, t.grp, e.event_time, e.longitude, e.latitude, b.phone_brand, b.device_model,
       a.is_installed, a.is_active, c.category, c.game
FROM train_devices t
LEFT JOIN device_events e ON t.device_id = e.device_id
LEFT JOIN phone_brands b ON t.device_id = b.device_id
LEFT JOIN app_events a ON e.event_id = a.event_id
LEFT JOIN app_labels l ON a.app_id = l.app_id
LEFT JOIN label_categories c ON l.label_id = c.label_id
