-- Each platform target beside the delivery totals of its platform and month.
WITH a AS (
  SELECT CAST(date_trunc('month', base_date) AS DATE) AS month, platform_id,
         SUM(volume) AS v, SUM(km) AS k, SUM(cost) AS c, SUM(vehicles) AS n
  FROM delivery GROUP BY 1, 2
)
SELECT pt.base_date, pt.platform_id,
       pt.volume AS target_volume, CAST(a.v AS DECIMAL(22,0)) AS actual_volume,
       pt.km AS target_km, CAST(a.k AS DECIMAL(22,0)) AS actual_km,
       pt.cost AS target_cost, CAST(a.c AS DECIMAL(22,2)) AS actual_cost,
       pt.vehicles AS target_vehicles, CAST(a.n AS DECIMAL(17,2)) AS actual_vehicles
FROM platform_target pt
LEFT JOIN a ON a.platform_id = pt.platform_id AND a.month = CAST(date_trunc('month', pt.base_date) AS DATE)
