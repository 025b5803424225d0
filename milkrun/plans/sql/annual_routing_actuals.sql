-- Routing means over measured (non-zero) months, with counts of unmeasured ones.
SELECT CAST(year(base_date) AS INTEGER) AS year, platform_id, COUNT(*) AS rows,
       CAST(SUM(CASE WHEN compliance <> 0 THEN compliance END) AS DOUBLE) / NULLIF(COUNT(CASE WHEN compliance <> 0 THEN compliance END), 0) AS compliance,
       CAST(SUM(CASE WHEN adherence <> 0 THEN adherence END) AS DOUBLE) / NULLIF(COUNT(CASE WHEN adherence <> 0 THEN adherence END), 0) AS adherence,
       COUNT(CASE WHEN compliance = 0 THEN 1 END) AS zero_compliance,
       COUNT(CASE WHEN adherence = 0 THEN 1 END) AS zero_adherence
FROM routing GROUP BY 1, 2
