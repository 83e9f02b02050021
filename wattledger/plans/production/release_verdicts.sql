-- Each production file's place among the releases of the latest year.
WITH records AS (SELECT DISTINCT record_id, file, @valid_year(year) AS year FROM production_reports),
latest AS (SELECT max(year) AS year FROM records),
files AS (
    SELECT file, max(year) AS last_year, count(*) AS records,
           count(*) FILTER (year IS NULL OR year <> (FROM latest)) AS other_year_records
    FROM records GROUP BY file
),
numbered AS (
    SELECT *, CASE WHEN last_year = (FROM latest)
                   THEN TRY_CAST(regexp_extract(file, 'M_([0-9]+)_' || last_year, 1) AS BIGINT) END AS release_number
    FROM files
)
SELECT file, last_year, release_number,
       CASE WHEN release_number < max(release_number) OVER () THEN 'superseded'
            WHEN release_number IS NOT NULL THEN 'newest'
            WHEN last_year = (FROM latest) THEN 'unnumbered'
            ELSE 'history' END AS verdict,
       records, other_year_records
FROM numbered
