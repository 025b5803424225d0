-- Payment codes per year, platform and kind.
SELECT CAST(year(base_date) AS INTEGER) AS year, platform_id,
       CASE WHEN payment_code = '0' THEN 'default'
            WHEN regexp_matches(payment_code, '^[0-9]+\.0$') THEN 'numeric'
            WHEN length(payment_code) > 200 THEN 'long'
            ELSE 'text' END AS kind,
       COUNT(*) AS rows, COUNT(DISTINCT payment_code) AS codes
FROM delivery GROUP BY 1, 2, 3
