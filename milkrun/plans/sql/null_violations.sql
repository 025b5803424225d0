-- Required columns holding NULLs.
SELECT 'platform' AS table_name, 'platform_id' AS column_name, COUNT(*) AS rows FROM platform WHERE platform_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'platform' AS table_name, 'platform_name' AS column_name, COUNT(*) AS rows FROM platform WHERE platform_name IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'platform_alias' AS table_name, 'alias' AS column_name, COUNT(*) AS rows FROM platform_alias WHERE alias IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'platform_alias' AS table_name, 'platform_id' AS column_name, COUNT(*) AS rows FROM platform_alias WHERE platform_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'carrier' AS table_name, 'carrier_id' AS column_name, COUNT(*) AS rows FROM carrier WHERE carrier_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'carrier' AS table_name, 'carrier_name' AS column_name, COUNT(*) AS rows FROM carrier WHERE carrier_name IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'carrier_alias' AS table_name, 'alias' AS column_name, COUNT(*) AS rows FROM carrier_alias WHERE alias IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'carrier_alias' AS table_name, 'carrier_id' AS column_name, COUNT(*) AS rows FROM carrier_alias WHERE carrier_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'global_target' AS table_name, 'base_date' AS column_name, COUNT(*) AS rows FROM global_target WHERE base_date IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'global_target' AS table_name, 'compliance' AS column_name, COUNT(*) AS rows FROM global_target WHERE compliance IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'global_target' AS table_name, 'adherence' AS column_name, COUNT(*) AS rows FROM global_target WHERE adherence IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'platform_target' AS table_name, 'base_date' AS column_name, COUNT(*) AS rows FROM platform_target WHERE base_date IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'platform_target' AS table_name, 'platform_id' AS column_name, COUNT(*) AS rows FROM platform_target WHERE platform_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'platform_target' AS table_name, 'cost_per_litre' AS column_name, COUNT(*) AS rows FROM platform_target WHERE cost_per_litre IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'platform_target' AS table_name, 'volume' AS column_name, COUNT(*) AS rows FROM platform_target WHERE volume IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'platform_target' AS table_name, 'km' AS column_name, COUNT(*) AS rows FROM platform_target WHERE km IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'platform_target' AS table_name, 'cost' AS column_name, COUNT(*) AS rows FROM platform_target WHERE cost IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'platform_target' AS table_name, 'vehicles' AS column_name, COUNT(*) AS rows FROM platform_target WHERE vehicles IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'platform_target' AS table_name, 'volume_per_km' AS column_name, COUNT(*) AS rows FROM platform_target WHERE volume_per_km IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'platform_target' AS table_name, 'volume_per_vehicle' AS column_name, COUNT(*) AS rows FROM platform_target WHERE volume_per_vehicle IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'routing' AS table_name, 'base_date' AS column_name, COUNT(*) AS rows FROM routing WHERE base_date IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'routing' AS table_name, 'platform_id' AS column_name, COUNT(*) AS rows FROM routing WHERE platform_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'routing' AS table_name, 'compliance' AS column_name, COUNT(*) AS rows FROM routing WHERE compliance IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'routing' AS table_name, 'adherence' AS column_name, COUNT(*) AS rows FROM routing WHERE adherence IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'delivery' AS table_name, 'delivery_id' AS column_name, COUNT(*) AS rows FROM delivery WHERE delivery_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'delivery' AS table_name, 'base_date' AS column_name, COUNT(*) AS rows FROM delivery WHERE base_date IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'delivery' AS table_name, 'platform_id' AS column_name, COUNT(*) AS rows FROM delivery WHERE platform_id IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'delivery' AS table_name, 'payment_code' AS column_name, COUNT(*) AS rows FROM delivery WHERE payment_code IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'delivery' AS table_name, 'delivery_site' AS column_name, COUNT(*) AS rows FROM delivery WHERE delivery_site IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'delivery' AS table_name, 'cost' AS column_name, COUNT(*) AS rows FROM delivery WHERE cost IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'delivery' AS table_name, 'volume' AS column_name, COUNT(*) AS rows FROM delivery WHERE volume IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'delivery' AS table_name, 'daily_volume' AS column_name, COUNT(*) AS rows FROM delivery WHERE daily_volume IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'delivery' AS table_name, 'km' AS column_name, COUNT(*) AS rows FROM delivery WHERE km IS NULL HAVING COUNT(*) > 0
UNION ALL SELECT 'delivery' AS table_name, 'vehicles' AS column_name, COUNT(*) AS rows FROM delivery WHERE vehicles IS NULL HAVING COUNT(*) > 0
