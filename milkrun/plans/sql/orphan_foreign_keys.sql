-- Child ids without a parent row, per foreign key.
SELECT 'platform_alias' AS child_table, platform_id AS id, COUNT(*) AS rows FROM platform_alias
  WHERE platform_id IS NULL OR platform_id NOT IN (SELECT platform_id FROM platform WHERE platform_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'carrier_alias', carrier_id, COUNT(*) FROM carrier_alias
  WHERE carrier_id IS NULL OR carrier_id NOT IN (SELECT carrier_id FROM carrier WHERE carrier_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'platform_target', platform_id, COUNT(*) FROM platform_target
  WHERE platform_id IS NULL OR platform_id NOT IN (SELECT platform_id FROM platform WHERE platform_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'routing', platform_id, COUNT(*) FROM routing
  WHERE platform_id IS NULL OR platform_id NOT IN (SELECT platform_id FROM platform WHERE platform_id IS NOT NULL) GROUP BY 2
UNION ALL SELECT 'delivery', platform_id, COUNT(*) FROM delivery
  WHERE platform_id IS NULL OR platform_id NOT IN (SELECT platform_id FROM platform WHERE platform_id IS NOT NULL) GROUP BY 2
