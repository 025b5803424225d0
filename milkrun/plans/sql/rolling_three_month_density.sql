-- Density and volume per vehicle over each month with deliveries and the two calendar months before it.
WITH m AS (
  SELECT CAST(date_trunc('month', base_date) AS DATE) AS month, platform_id,
         year(base_date) * 12 + month(base_date) AS month_no,
         SUM(volume) AS volume, SUM(km) AS km, SUM(daily_volume) AS daily_volume, SUM(vehicles) AS vehicles
  FROM delivery GROUP BY 1, 2, 3
)
SELECT a.month, a.platform_id, CAST(COUNT(*) AS INTEGER) AS months_with_data,
       CASE WHEN SUM(b.km) = 0 THEN 0.0 ELSE CAST(SUM(b.volume) AS DOUBLE) / CAST(SUM(b.km) AS DOUBLE) END AS density,
       CASE WHEN SUM(b.vehicles) = 0 THEN 0.0 ELSE CAST(SUM(b.daily_volume) AS DOUBLE) / CAST(SUM(b.vehicles) AS DOUBLE) END AS volume_per_vehicle
FROM m a JOIN m b ON a.platform_id = b.platform_id AND b.month_no BETWEEN a.month_no - 2 AND a.month_no
GROUP BY 1, 2
