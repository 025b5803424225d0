-- Deliveries whose own KPI lies more than one and a half quartile distances outside the quartiles of their platform's year.
WITH raw AS (
  SELECT delivery_id, year(base_date) AS year, platform_id, CAST(cost AS DOUBLE) AS cost, CAST(volume AS DOUBLE) AS volume,
         CAST(daily_volume AS DOUBLE) AS daily_volume, CAST(km AS DOUBLE) AS km, CAST(vehicles AS DOUBLE) AS vehicles
  FROM delivery
),
kpis AS (
  SELECT delivery_id, year, platform_id, 'cost_per_litre' AS kpi, cost / volume AS value FROM raw WHERE volume <> 0
  UNION ALL SELECT delivery_id, year, platform_id, 'density', volume / km FROM raw WHERE km <> 0
  UNION ALL SELECT delivery_id, year, platform_id, 'volume_per_vehicle', daily_volume / vehicles FROM raw WHERE vehicles <> 0
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kpi, year, platform_id ORDER BY value) AS rank,
         COUNT(*) OVER (PARTITION BY kpi, year, platform_id) AS n
  FROM kpis
),
quartiles AS (
  SELECT kpi, year, platform_id, MIN(value) FILTER (4 * rank >= n) AS q1, MIN(value) FILTER (4 * rank >= 3 * n) AS q3
  FROM ranked GROUP BY ALL
)
SELECT delivery_id, kpi, value, q1 - 1.5::DOUBLE * (q3 - q1) AS low, q3 + 1.5::DOUBLE * (q3 - q1) AS high
FROM kpis JOIN quartiles USING (kpi, year, platform_id)
WHERE value < q1 - 1.5::DOUBLE * (q3 - q1) OR value > q3 + 1.5::DOUBLE * (q3 - q1)
