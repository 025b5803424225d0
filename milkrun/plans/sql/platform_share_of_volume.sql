-- Each platform's share of its year's volume and cost.
WITH p AS (
  SELECT CAST(year(base_date) AS INTEGER) AS year, platform_id, SUM(volume) AS volume, SUM(cost) AS cost
  FROM delivery GROUP BY 1, 2
)
SELECT year, platform_id, CAST(volume AS DECIMAL(22,0)) AS volume, CAST(cost AS DECIMAL(22,2)) AS cost,
       CASE WHEN SUM(volume) OVER (PARTITION BY year) <> 0
            THEN CAST(volume AS DOUBLE) / CAST(SUM(volume) OVER (PARTITION BY year) AS DOUBLE) END AS volume_share,
       CASE WHEN SUM(cost) OVER (PARTITION BY year) <> 0
            THEN CAST(cost AS DOUBLE) / CAST(SUM(cost) OVER (PARTITION BY year) AS DOUBLE) END AS cost_share
FROM p
