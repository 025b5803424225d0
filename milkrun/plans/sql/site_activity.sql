-- Each site's activity over all years.
SELECT delivery_site, MIN(base_date) AS first_date, MAX(base_date) AS last_date,
       COUNT(DISTINCT base_date) AS active_days, COUNT(*) AS deliveries,
       CAST(SUM(volume) AS DECIMAL(22,0)) AS volume,
       list(DISTINCT platform_id ORDER BY platform_id) AS platforms
FROM delivery GROUP BY 1
