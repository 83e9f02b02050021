-- Every month cell of every record, null ones included, with its value if it is a number.
SELECT record_id, file, name[:-5] AS family, month(strptime(name[-3:], '%b'))::INTEGER AS month, cell,
       @number(cell) AS value
FROM (SELECT DISTINCT * FROM production_reports)
UNPIVOT INCLUDE NULLS (cell FOR name IN (COLUMNS('^(quantity|tot_mmbtu|elec_mmbtu|netgen|grossgen)_...$')))
