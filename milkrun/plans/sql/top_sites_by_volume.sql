-- The five sites with the largest volume per year and platform, ties by site text.
WITH s AS (
  SELECT CAST(year(base_date) AS INTEGER) AS year, platform_id, delivery_site, SUM(volume) AS volume
  FROM delivery GROUP BY 1, 2, 3
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY year, platform_id ORDER BY volume DESC, delivery_site ASC) AS rank,
         SUM(volume) OVER (PARTITION BY year, platform_id) AS total
  FROM s
)
SELECT year, platform_id, CAST(rank AS INTEGER) AS rank, delivery_site, CAST(volume AS DECIMAL(22,0)) AS volume,
       CASE WHEN total <> 0 THEN CAST(volume AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM r WHERE rank <= 5
