-- Yearly totals per platform and exact site text.
SELECT CAST(year(base_date) AS INTEGER) AS year, platform_id, delivery_site, COUNT(*) AS deliveries,
       CAST(SUM(volume) AS DECIMAL(22,0)) AS volume, CAST(SUM(cost) AS DECIMAL(22,2)) AS cost,
       COUNT(DISTINCT base_date) AS days
FROM delivery GROUP BY 1, 2, 3
