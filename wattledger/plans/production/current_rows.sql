-- Each record of a file that is not superseded, once, with its valid year.
SELECT DISTINCT *, @valid_year(year) AS valid_year
FROM production_reports
WHERE file NOT IN (SELECT file FROM @release_verdicts WHERE verdict = 'superseded')
