-- Mean targets per year and platform over platform targets joined to a global target of the same day.
SELECT CAST(year(pt.base_date) AS INTEGER) AS year,
       pt.platform_id,
       COUNT(*) AS joined_rows,
       CAST(SUM(pt.volume_per_vehicle) AS DOUBLE) / COUNT(pt.volume_per_vehicle) AS target_volume_per_vehicle,
       CAST(SUM(pt.volume_per_km) AS DOUBLE) / COUNT(pt.volume_per_km) AS target_density,
       CAST(SUM(pt.cost_per_litre) AS DOUBLE) / COUNT(pt.cost_per_litre) AS target_cost_per_litre,
       CAST(SUM(g.compliance) AS DOUBLE) / COUNT(g.compliance) AS target_compliance,
       CAST(SUM(g.adherence) AS DOUBLE) / COUNT(g.adherence) AS target_adherence
FROM platform_target pt
JOIN global_target g ON pt.base_date = g.base_date
GROUP BY 1, 2
