-- Per workbook with an Indicadores sheet: data rows and the first and last valid delivery date.
WITH c AS (SELECT DISTINCT * FROM sheet_cells WHERE sheet = 'Indicadores'),
ext AS (
  SELECT source, batch_seq, MAX(n_rows) AS n_rows, bool_or(date1904) AS d1904 FROM c GROUP BY 1, 2
), serials AS (
  SELECT c.source, c.batch_seq, c.num_value AS n, ext.d1904,
         CASE WHEN ext.d1904 THEN DATE '1904-01-01' ELSE DATE '1899-12-30' END AS epoch
  FROM c JOIN ext USING (source, batch_seq)
  WHERE c.col_idx = 0 AND c.row_idx >= 1 AND c.row_idx < ext.n_rows
), dates AS (
  SELECT source, batch_seq,
         CASE WHEN n IS NOT NULL AND NOT isnan(n) AND n >= 1 AND (d1904 OR n >= 61)
                   AND floor(round(n * 86400) / 86400) <= date_diff('day', epoch, DATE '9999-12-31')
              THEN epoch + CAST(floor(round(n * 86400) / 86400) AS INTEGER) END AS d
  FROM serials
), bounds AS (
  SELECT ext.source, ext.batch_seq, CAST(GREATEST(ext.n_rows - 1, 0) AS BIGINT) AS rows,
         MIN(dates.d) AS first_date, MAX(dates.d) AS last_date
  FROM ext LEFT JOIN dates USING (source, batch_seq)
  GROUP BY 1, 2, 3
)
SELECT * FROM bounds
