-- Yearly cost per carrier beside the cost of its volumes at the average of each platform it served.
WITH sums AS (
  SELECT YEAR(d.base_date) AS year, d.platform_id, dc.carrier_id, COUNT(*) AS deliveries, SUM(d.volume) AS volume, SUM(d.cost) AS cost
  FROM delivery d LEFT JOIN delivery_carrier dc USING (delivery_id) GROUP BY 1, 2, 3
), platforms AS (
  SELECT year, platform_id, SUM(volume) AS all_volume, SUM(cost) AS all_cost FROM sums GROUP BY 1, 2
), carriers AS (
  SELECT s.year, carrier_id, SUM(deliveries) AS deliveries, SUM(volume) AS volume, SUM(cost) AS cost,
         SUM(CASE WHEN all_volume = 0 THEN CAST(cost AS DOUBLE)
                  ELSE CAST(all_cost AS DOUBLE) * CAST(volume AS DOUBLE) / CAST(all_volume AS DOUBLE) END) AS expected_cost
  FROM sums s JOIN platforms p ON s.year IS NOT DISTINCT FROM p.year AND s.platform_id IS NOT DISTINCT FROM p.platform_id
  GROUP BY 1, 2
)
SELECT CAST(year AS INTEGER) AS year, carrier_id, CAST(deliveries AS BIGINT) AS deliveries, CAST(volume AS DECIMAL(22,0)) AS volume,
       CAST(cost AS DECIMAL(22,2)) AS cost, expected_cost, CAST(cost AS DOUBLE) / NULLIF(expected_cost, 0) AS cost_index
FROM carriers
