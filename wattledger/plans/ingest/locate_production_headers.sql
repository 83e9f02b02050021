-- Each production workbook's generation sheet, its header row and whether it loads.
WITH sheet_rows AS (SELECT DISTINCT * FROM production_sheet_rows),
workbooks AS (
    SELECT path, min(sheet_index) FILTER (contains(lower(sheet_name), 'generation')) AS sheet_index FROM sheet_rows
    GROUP BY path
),
sheets AS (
    SELECT path, sheet_index, sheet_name,
           min(row_index) FILTER (lower(cells[2]) = 'plant id') AS in_second,
           min(row_index) FILTER (lower(cells[1]) = 'plant id') AS in_first,
           count(error) AS errors, max(len(cells)) AS width, list(row_index) AS row_indexes
    FROM workbooks LEFT JOIN sheet_rows USING (path, sheet_index) GROUP BY ALL
)
SELECT path, sheet_index, sheet_name, header_row,
       CASE WHEN in_second IS NOT NULL THEN 1 WHEN in_first IS NOT NULL THEN 0 END AS marker_column,
       CASE WHEN sheet_index IS NULL THEN 'no_sheet'
            WHEN errors > 0 THEN 'read_error'
            WHEN header_row IS NULL THEN 'no_marker'
            WHEN list_count(cells) < len(cells) OR len(cells) < width THEN 'bad_header' ELSE 'loaded' END AS verdict,
       if(verdict = 'loaded', len(list_filter(row_indexes, lambda i: i > header_row)), 0) AS data_rows
FROM (SELECT *, coalesce(in_second, in_first) AS header_row FROM sheets)
LEFT JOIN (SELECT path, sheet_index, row_index AS header_row, cells FROM sheet_rows)
  USING (path, sheet_index, header_row)
