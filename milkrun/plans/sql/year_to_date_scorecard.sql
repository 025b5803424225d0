-- Delivery KPIs accumulated from January to each month with deliveries.
WITH m AS (
  SELECT CAST(year(base_date) AS INTEGER) AS year, CAST(month(base_date) AS INTEGER) AS month, platform_id,
         SUM(cost) AS c, SUM(volume) AS v, SUM(daily_volume) AS dv, SUM(km) AS k, SUM(vehicles) AS n
  FROM delivery GROUP BY 1, 2, 3
), y AS (
  SELECT a.year, a.month, a.platform_id, SUM(b.c) AS c, SUM(b.v) AS v, SUM(b.dv) AS dv, SUM(b.k) AS k, SUM(b.n) AS n
  FROM m a JOIN m b ON a.platform_id = b.platform_id AND a.year = b.year AND b.month <= a.month
  GROUP BY 1, 2, 3
)
SELECT year, month, platform_id, CAST(v AS DECIMAL(22,0)) AS ytd_volume,
       CASE WHEN n = 0 THEN 0.0 ELSE CAST(dv AS DOUBLE) / CAST(n AS DOUBLE) END AS volume_per_vehicle,
       CASE WHEN k = 0 THEN 0.0 ELSE CAST(v AS DOUBLE) / CAST(k AS DOUBLE) END AS density,
       CASE WHEN k = 0 THEN 0.0
            WHEN v = 0 THEN CAST(error('cost per litre: total km is not 0 but total volume is 0') AS DOUBLE)
            ELSE CAST(c AS DOUBLE) / CAST(v AS DOUBLE) END AS cost_per_litre
FROM y
