-- Delivery totals of year-platform pairs without joined targets.
WITH t AS (
  SELECT DISTINCT CAST(year(pt.base_date) AS INTEGER) AS year, pt.platform_id
  FROM platform_target pt JOIN global_target g ON pt.base_date = g.base_date
)
SELECT CAST(year(d.base_date) AS INTEGER) AS year, d.platform_id, COUNT(*) AS rows,
       CAST(SUM(d.volume) AS DECIMAL(22,0)) AS volume, CAST(SUM(d.cost) AS DECIMAL(22,2)) AS cost
FROM delivery d
WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.year = year(d.base_date) AND t.platform_id = d.platform_id)
GROUP BY 1, 2
