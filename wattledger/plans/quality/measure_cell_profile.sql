-- What the month cells of each file and family hold.
SELECT file, family, count(*) FILTER (cell IS NULL) AS null_cells, count(*) FILTER (cell = '.') AS dot_cells,
       count(value) AS number_cells, count(*) - null_cells - dot_cells - number_cells AS bad_cells,
       count(*) FILTER (value = 0) AS zero_cells, count(*) FILTER (value < 0) AS negative_cells,
       min(value) AS min_value, max(value) AS max_value
FROM @month_cells GROUP BY file, family
