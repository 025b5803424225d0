-- Daily delivery totals per platform, with distinct sites compared exactly.
SELECT base_date, platform_id, COUNT(*) AS deliveries,
       CAST(SUM(volume) AS DECIMAL(22,0)) AS volume, CAST(SUM(daily_volume) AS DECIMAL(22,4)) AS daily_volume,
       CAST(SUM(km) AS DECIMAL(22,0)) AS km, CAST(SUM(cost) AS DECIMAL(22,2)) AS cost,
       CAST(SUM(vehicles) AS DECIMAL(17,2)) AS vehicles, COUNT(DISTINCT delivery_site) AS distinct_sites
FROM delivery GROUP BY 1, 2
