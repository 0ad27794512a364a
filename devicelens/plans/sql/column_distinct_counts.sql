SELECT 'train_devices' AS table_name, 'device_id' AS column_name, count(DISTINCT device_id) + max(CASE WHEN device_id IS NULL THEN 1 ELSE 0 END) AS distinct_values FROM train_devices
UNION ALL SELECT 'train_devices', 'gender', count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) FROM train_devices
UNION ALL SELECT 'train_devices', 'age', count(DISTINCT age) + max(CASE WHEN age IS NULL THEN 1 ELSE 0 END) FROM train_devices
UNION ALL SELECT 'train_devices', 'grp', count(DISTINCT grp) + max(CASE WHEN grp IS NULL THEN 1 ELSE 0 END) FROM train_devices
UNION ALL SELECT 'test_devices', 'device_id', count(DISTINCT device_id) + max(CASE WHEN device_id IS NULL THEN 1 ELSE 0 END) FROM test_devices
UNION ALL SELECT 'phone_brands', 'device_id', count(DISTINCT device_id) + max(CASE WHEN device_id IS NULL THEN 1 ELSE 0 END) FROM phone_brands
UNION ALL SELECT 'phone_brands', 'phone_brand', count(DISTINCT phone_brand) + max(CASE WHEN phone_brand IS NULL THEN 1 ELSE 0 END) FROM phone_brands
UNION ALL SELECT 'phone_brands', 'device_model', count(DISTINCT device_model) + max(CASE WHEN device_model IS NULL THEN 1 ELSE 0 END) FROM phone_brands
UNION ALL SELECT 'device_events', 'event_id', count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) FROM device_events
UNION ALL SELECT 'device_events', 'device_id', count(DISTINCT device_id) + max(CASE WHEN device_id IS NULL THEN 1 ELSE 0 END) FROM device_events
UNION ALL SELECT 'device_events', 'event_time', count(DISTINCT event_time) + max(CASE WHEN event_time IS NULL THEN 1 ELSE 0 END) FROM device_events
UNION ALL SELECT 'device_events', 'longitude', count(DISTINCT longitude) + max(CASE WHEN longitude IS NULL THEN 1 ELSE 0 END) FROM device_events
UNION ALL SELECT 'device_events', 'latitude', count(DISTINCT latitude) + max(CASE WHEN latitude IS NULL THEN 1 ELSE 0 END) FROM device_events
UNION ALL SELECT 'app_events', 'event_id', count(DISTINCT event_id) + max(CASE WHEN event_id IS NULL THEN 1 ELSE 0 END) FROM app_events
UNION ALL SELECT 'app_events', 'app_id', count(DISTINCT app_id) + max(CASE WHEN app_id IS NULL THEN 1 ELSE 0 END) FROM app_events
UNION ALL SELECT 'app_events', 'is_installed', count(DISTINCT is_installed) + max(CASE WHEN is_installed IS NULL THEN 1 ELSE 0 END) FROM app_events
UNION ALL SELECT 'app_events', 'is_active', count(DISTINCT is_active) + max(CASE WHEN is_active IS NULL THEN 1 ELSE 0 END) FROM app_events
UNION ALL SELECT 'app_labels', 'app_id', count(DISTINCT app_id) + max(CASE WHEN app_id IS NULL THEN 1 ELSE 0 END) FROM app_labels
UNION ALL SELECT 'app_labels', 'label_id', count(DISTINCT label_id) + max(CASE WHEN label_id IS NULL THEN 1 ELSE 0 END) FROM app_labels
UNION ALL SELECT 'label_categories', 'label_id', count(DISTINCT label_id) + max(CASE WHEN label_id IS NULL THEN 1 ELSE 0 END) FROM label_categories
UNION ALL SELECT 'label_categories', 'category', count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) FROM label_categories
UNION ALL SELECT 'label_categories', 'game', count(DISTINCT game) + max(CASE WHEN game IS NULL THEN 1 ELSE 0 END) FROM label_categories
UNION ALL SELECT 'submission_template', 'device_id', count(DISTINCT device_id) + max(CASE WHEN device_id IS NULL THEN 1 ELSE 0 END) FROM submission_template
UNION ALL SELECT 'submission_template', 'f_24', count(DISTINCT f_24) + max(CASE WHEN f_24 IS NULL THEN 1 ELSE 0 END) FROM submission_template
UNION ALL SELECT 'submission_template', 'f25_29', count(DISTINCT f25_29) + max(CASE WHEN f25_29 IS NULL THEN 1 ELSE 0 END) FROM submission_template
UNION ALL SELECT 'submission_template', 'f30_35', count(DISTINCT f30_35) + max(CASE WHEN f30_35 IS NULL THEN 1 ELSE 0 END) FROM submission_template
UNION ALL SELECT 'submission_template', 'f36_44', count(DISTINCT f36_44) + max(CASE WHEN f36_44 IS NULL THEN 1 ELSE 0 END) FROM submission_template
UNION ALL SELECT 'submission_template', 'f45_up', count(DISTINCT f45_up) + max(CASE WHEN f45_up IS NULL THEN 1 ELSE 0 END) FROM submission_template
UNION ALL SELECT 'submission_template', 'm_24', count(DISTINCT m_24) + max(CASE WHEN m_24 IS NULL THEN 1 ELSE 0 END) FROM submission_template
UNION ALL SELECT 'submission_template', 'm25_29', count(DISTINCT m25_29) + max(CASE WHEN m25_29 IS NULL THEN 1 ELSE 0 END) FROM submission_template
UNION ALL SELECT 'submission_template', 'm30_35', count(DISTINCT m30_35) + max(CASE WHEN m30_35 IS NULL THEN 1 ELSE 0 END) FROM submission_template
UNION ALL SELECT 'submission_template', 'm36_44', count(DISTINCT m36_44) + max(CASE WHEN m36_44 IS NULL THEN 1 ELSE 0 END) FROM submission_template
UNION ALL SELECT 'submission_template', 'm45_up', count(DISTINCT m45_up) + max(CASE WHEN m45_up IS NULL THEN 1 ELSE 0 END) FROM submission_template
