-- Targets beside actuals per year and platform, for pairs that have joined targets.
WITH t AS (
  SELECT CAST(year(pt.base_date) AS INTEGER) AS year, pt.platform_id,
         CAST(SUM(pt.volume_per_vehicle) AS DOUBLE) / COUNT(*) AS target_volume_per_vehicle,
         CAST(SUM(pt.volume_per_km) AS DOUBLE) / COUNT(*) AS target_density,
         CAST(SUM(pt.cost_per_litre) AS DOUBLE) / COUNT(*) AS target_cost_per_litre,
         CAST(SUM(g.compliance) AS DOUBLE) / COUNT(*) AS target_compliance,
         CAST(SUM(g.adherence) AS DOUBLE) / COUNT(*) AS target_adherence
  FROM platform_target pt JOIN global_target g ON pt.base_date = g.base_date
  GROUP BY 1, 2
), d AS (
  SELECT CAST(year(base_date) AS INTEGER) AS year, platform_id,
         SUM(cost) AS c, SUM(volume) AS v, SUM(daily_volume) AS dv, SUM(km) AS k, SUM(vehicles) AS n
  FROM delivery GROUP BY 1, 2
), r AS (
  SELECT CAST(year(base_date) AS INTEGER) AS year, platform_id,
         CAST(SUM(CASE WHEN compliance <> 0 THEN compliance END) AS DOUBLE) / NULLIF(COUNT(CASE WHEN compliance <> 0 THEN 1 END), 0) AS compliance,
         CAST(SUM(CASE WHEN adherence <> 0 THEN adherence END) AS DOUBLE) / NULLIF(COUNT(CASE WHEN adherence <> 0 THEN 1 END), 0) AS adherence
  FROM routing GROUP BY 1, 2
)
SELECT t.year, t.platform_id,
       t.target_volume_per_vehicle,
       CASE WHEN d.n = 0 THEN 0.0 ELSE CAST(d.dv AS DOUBLE) / CAST(d.n AS DOUBLE) END AS volume_per_vehicle,
       t.target_density,
       CASE WHEN d.k = 0 THEN 0.0 ELSE CAST(d.v AS DOUBLE) / CAST(d.k AS DOUBLE) END AS density,
       t.target_cost_per_litre,
       CASE WHEN d.k = 0 THEN 0.0
            WHEN d.v = 0 THEN CAST(error('cost per litre: total km is not 0 but total volume is 0') AS DOUBLE)
            ELSE CAST(d.c AS DOUBLE) / CAST(d.v AS DOUBLE) END AS cost_per_litre,
       t.target_compliance, r.compliance,
       t.target_adherence, r.adherence
FROM t
LEFT JOIN d ON d.year = t.year AND d.platform_id = t.platform_id
LEFT JOIN r ON r.year = t.year AND r.platform_id = t.platform_id
