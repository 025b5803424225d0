-- Year-platform pairs whose delivery KPIs hit a zero-divisor guard.
WITH s AS (
  SELECT CAST(year(base_date) AS INTEGER) AS year, platform_id, COUNT(*) AS deliveries,
         SUM(vehicles) AS n, SUM(km) AS k, SUM(volume) AS v, CAST(SUM(cost) AS DECIMAL(22,2)) AS cost
  FROM delivery GROUP BY 1, 2
)
SELECT year, platform_id, 'vehicles' AS guard, deliveries, cost FROM s WHERE n = 0
UNION ALL SELECT year, platform_id, 'km', deliveries, cost FROM s WHERE k = 0
UNION ALL SELECT year, platform_id, 'volume', deliveries, cost FROM s WHERE k <> 0 AND v = 0
