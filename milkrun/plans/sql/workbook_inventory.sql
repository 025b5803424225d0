-- Per workbook and sheet: distinct cells, text and numeric cells, extent and date epoch.
SELECT source, batch_seq, sheet, COUNT(*) AS cells, COUNT(text_value) AS text_cells,
       COUNT(num_value) AS numeric_cells, MAX(n_rows) AS n_rows, MAX(n_cols) AS n_cols,
       bool_or(date1904) AS date1904
FROM (SELECT DISTINCT * FROM sheet_cells) c
GROUP BY 1, 2, 3
