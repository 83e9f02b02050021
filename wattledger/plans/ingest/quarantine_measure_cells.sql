-- The measure cells that are filled in but hold no number.
WITH reports AS (
    SELECT path, file, row_index, plant_id, @valid_year(year) AS year FROM @stage_production_sheets
), releases AS (
    SELECT DISTINCT file, TRY_CAST(regexp_extract(file, 'M_([0-9]+)_' || year, 1) AS BIGINT) AS release_number
    FROM reports WHERE year = (SELECT max(year) FROM reports)
), cells AS (
    SELECT DISTINCT path, row_index, column_index, cells[column_index + 1] AS cell, metric, month
    FROM production_sheet_rows
    JOIN @locate_production_headers USING (path, sheet_index)
    JOIN @resolve_measure_columns USING (path)
    WHERE role = 'measure'
)
SELECT cells.*, plant_id, year,
       file IN (SELECT file FROM releases WHERE release_number < (SELECT max(release_number) FROM releases)) AS superseded
FROM cells JOIN reports USING (path, row_index)
WHERE cell != '.' AND @number(cell) IS NULL
