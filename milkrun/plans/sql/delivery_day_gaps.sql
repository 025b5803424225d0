-- Runs of days without deliveries inside each platform's active period.
WITH d AS (SELECT DISTINCT platform_id, base_date FROM delivery),
l AS (SELECT platform_id, base_date, LAG(base_date) OVER (PARTITION BY platform_id ORDER BY base_date) AS prev FROM d)
SELECT platform_id, CAST(prev + INTERVAL 1 DAY AS DATE) AS gap_start, CAST(base_date - INTERVAL 1 DAY AS DATE) AS gap_end,
       CAST(date_diff('day', prev, base_date) - 1 AS INTEGER) AS days
FROM l WHERE date_diff('day', prev, base_date) > 1
