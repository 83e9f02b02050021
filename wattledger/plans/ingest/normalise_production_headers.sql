-- The standard name of every header cell of each loaded production workbook.
WITH header_rows AS (
    SELECT DISTINCT path, cells
    FROM @locate_production_headers JOIN production_sheet_rows USING (path, sheet_index)
    WHERE verdict = 'loaded' AND row_index = header_row
),
headers AS (
    SELECT path, (generate_subscripts(cells, 1) - 1)::INTEGER AS column_index, unnest(cells) AS raw_header,
           list_transform(range(1, 13), lambda m: upper(monthname(make_date(2000, m, 1)))) AS month_names
    FROM header_rows
),
ruled AS (
    SELECT *, list_transform(month_names, lambda m: [m, m[:3]])
              || [['ELECTRIC', 'ELEC'], ['&', 'AND']]
              || list_transform(month_names, lambda m: ['MMBTU' || m[:3], 'MMBTU ' || m[:3]])
              || [['MMBTUPER', 'MMBTU PER'], ['MMBTUS', 'MMBTU'], ['NUCLEAR UNIT I.D.', 'NUCLEAR UNIT ID'],
                  ['PLANT STATE', 'STATE'], ['RESERVED ', 'RESERVED'],
                  ['AER FUEL TYPE CODE', 'MER FUEL TYPE CODE']] AS rules
    FROM headers
),
named AS (
    SELECT path, column_index, raw_header,
           list_reduce(rules, lambda so_far, pair: [replace(so_far[1], pair[1], pair[2])],
                       [upper(replace(replace(raw_header, chr(10), ' '), '_', ' '))])[1] AS name
    FROM ruled
)
SELECT *, column_index = min(column_index) OVER (PARTITION BY path, name) AS kept FROM named
