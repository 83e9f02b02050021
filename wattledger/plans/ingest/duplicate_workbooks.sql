-- The production workbooks that have the same bytes as an earlier one.
SELECT path, first(path) OVER copies AS original_path, file <> first(file) OVER copies AS renamed
FROM workbook_files JOIN @discover_production_files USING (path)
WHERE verdict = 'workbook' AND size_bytes > 0
WINDOW copies AS (PARTITION BY content ORDER BY modified_at, path)
QUALIFY path <> original_path
