-- Delivered volume against the monthly volume target, with the run of consecutive months below target.
WITH t AS (
  SELECT platform_id, CAST(date_trunc('month', base_date) AS DATE) AS month, SUM(volume) AS target_volume
  FROM platform_target GROUP BY 1, 2
), a AS (
  SELECT platform_id, CAST(date_trunc('month', base_date) AS DATE) AS month, SUM(volume) AS actual_volume
  FROM delivery GROUP BY 1, 2
), r AS (
  SELECT t.platform_id, t.month, t.target_volume, COALESCE(a.actual_volume, 0) AS actual_volume,
         year(t.month) * 12 + month(t.month) AS month_no,
         COALESCE(a.actual_volume, 0) < t.target_volume AS below
  FROM t LEFT JOIN a USING (platform_id, month)
), g AS (
  SELECT *, month_no - ROW_NUMBER() OVER (PARTITION BY platform_id, below ORDER BY month_no) AS run FROM r
)
SELECT platform_id, month, CAST(target_volume AS DECIMAL(22,0)) AS target_volume,
       CAST(actual_volume AS DECIMAL(22,0)) AS actual_volume,
       CASE WHEN target_volume <> 0 THEN CAST(actual_volume AS DOUBLE) / CAST(target_volume AS DOUBLE) END AS attainment,
       below,
       CAST(CASE WHEN below THEN ROW_NUMBER() OVER (PARTITION BY platform_id, below, run ORDER BY month_no) ELSE 0 END AS INTEGER) AS below_streak
FROM g
