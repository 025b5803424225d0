-- Each year's change in overall cost per litre, split by platform into a rate and a mix effect.
WITH sums AS (
  SELECT CAST(year(base_date) AS INTEGER) AS year, platform_id, CAST(SUM(cost) AS DOUBLE) AS cost, CAST(SUM(volume) AS DOUBLE) AS volume, SUM(km) AS km
  FROM delivery GROUP BY 1, 2
),
platforms AS (
  SELECT year, platform_id, CASE WHEN km = 0 THEN 0 ELSE cost / volume END AS c,
         volume / NULLIF(SUM(volume) OVER (PARTITION BY year), 0) AS s
  FROM sums
),
years AS (SELECT year, SUM(s * c) AS overall, COUNT(s) > 0 AS has_volume FROM platforms GROUP BY 1),
pairs AS (
  SELECT n.year, o.overall, n.has_volume AND o.has_volume AS known FROM years n JOIN years o ON o.year = n.year - 1
),
keys AS (
  SELECT DISTINCT p.year, f.platform_id FROM pairs p JOIN platforms f ON f.year IN (p.year, p.year - 1)
)
SELECT k.year, k.platform_id, n.c AS cost_per_litre, o.c AS previous,
       CASE WHEN known THEN COALESCE(n.s * (n.c - COALESCE(o.c, overall)), 0) END AS rate_effect,
       CASE WHEN known THEN (COALESCE(n.s, 0) - COALESCE(o.s, 0)) * (COALESCE(o.c, overall) - overall) END AS mix_effect
FROM keys k JOIN pairs p USING (year)
LEFT JOIN platforms n ON n.year = k.year AND n.platform_id = k.platform_id
LEFT JOIN platforms o ON o.year = k.year - 1 AND o.platform_id = k.platform_id
