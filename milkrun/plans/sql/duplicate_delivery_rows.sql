-- Deliveries repeating in every column but the id.
SELECT base_date, platform_id, payment_code, delivery_site, cost, volume, daily_volume, km, vehicles,
       COUNT(*) AS copies, list(delivery_id ORDER BY delivery_id) AS ids
FROM delivery GROUP BY ALL HAVING COUNT(*) >= 2
