-- Primary key values held by more than one row, per table.
SELECT 'platform' AS table_name, CAST(platform_id AS VARCHAR) AS key_value, COUNT(*) AS rows FROM platform GROUP BY platform_id HAVING COUNT(*) > 1
UNION ALL SELECT 'platform_alias', alias, COUNT(*) FROM platform_alias GROUP BY alias HAVING COUNT(*) > 1
UNION ALL SELECT 'carrier', CAST(carrier_id AS VARCHAR), COUNT(*) FROM carrier GROUP BY carrier_id HAVING COUNT(*) > 1
UNION ALL SELECT 'carrier_alias', alias, COUNT(*) FROM carrier_alias GROUP BY alias HAVING COUNT(*) > 1
UNION ALL SELECT 'global_target', CAST(base_date AS VARCHAR), COUNT(*) FROM global_target GROUP BY base_date HAVING COUNT(*) > 1
UNION ALL SELECT 'platform_target', concat_ws('|', CAST(base_date AS VARCHAR), CAST(platform_id AS VARCHAR)), COUNT(*) FROM platform_target GROUP BY base_date, platform_id HAVING COUNT(*) > 1
UNION ALL SELECT 'routing', concat_ws('|', CAST(base_date AS VARCHAR), CAST(platform_id AS VARCHAR)), COUNT(*) FROM routing GROUP BY base_date, platform_id HAVING COUNT(*) > 1
UNION ALL SELECT 'delivery', CAST(delivery_id AS VARCHAR), COUNT(*) FROM delivery GROUP BY delivery_id HAVING COUNT(*) > 1
