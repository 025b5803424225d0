-- Delivery totals and KPIs per year and platform.
SELECT year, platform_id, deliveries, total_cost, total_volume, total_daily_volume, total_km, total_vehicles,
       CASE WHEN total_vehicles = 0 THEN 0.0 ELSE CAST(total_daily_volume AS DOUBLE) / CAST(total_vehicles AS DOUBLE) END AS volume_per_vehicle,
       CASE WHEN total_km = 0 THEN 0.0 ELSE CAST(total_volume AS DOUBLE) / CAST(total_km AS DOUBLE) END AS density,
       CASE WHEN total_km = 0 THEN 0.0
            WHEN total_volume = 0 THEN CAST(error('cost per litre: total km is not 0 but total volume is 0') AS DOUBLE)
            ELSE CAST(total_cost AS DOUBLE) / CAST(total_volume AS DOUBLE) END AS cost_per_litre
FROM (
  SELECT CAST(year(base_date) AS INTEGER) AS year, platform_id, COUNT(*) AS deliveries,
         CAST(SUM(cost) AS DECIMAL(22,2)) AS total_cost,
         CAST(SUM(volume) AS DECIMAL(22,0)) AS total_volume,
         CAST(SUM(daily_volume) AS DECIMAL(22,4)) AS total_daily_volume,
         CAST(SUM(km) AS DECIMAL(22,0)) AS total_km,
         CAST(SUM(vehicles) AS DECIMAL(17,2)) AS total_vehicles
  FROM delivery GROUP BY 1, 2
) s
