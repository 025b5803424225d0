-- Platform-months with deliveries but no routing row, or only unmeasured routing rows.
WITH d AS (
  SELECT CAST(date_trunc('month', base_date) AS DATE) AS month, platform_id, COUNT(*) AS deliveries
  FROM delivery GROUP BY 1, 2
), r AS (
  SELECT CAST(date_trunc('month', base_date) AS DATE) AS month, platform_id, COUNT(*) AS n,
         COUNT(CASE WHEN compliance = 0 AND adherence = 0 THEN 1 END) AS z
  FROM routing GROUP BY 1, 2
)
SELECT d.month, d.platform_id, CASE WHEN r.n IS NULL THEN 'missing' ELSE 'zero' END AS gap, d.deliveries
FROM d LEFT JOIN r ON d.month = r.month AND d.platform_id = r.platform_id
WHERE r.n IS NULL OR r.z = r.n
