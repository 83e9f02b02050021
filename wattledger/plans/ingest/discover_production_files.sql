-- What each file under the extract root is, going by its path.
WITH files AS (
    SELECT path, string_split(path, '/')[-1] AS file, (len(string_split(path, '/')) - 2)::INTEGER AS depth,
           octet_length(content) AS size_bytes,
           depth IN (2, 3) AND contains(file, '.xls') AND NOT contains(path, '/.') AS eligible
    FROM workbook_files WHERE starts_with(path, 'extracts/')
),
judged AS (
    SELECT * EXCLUDE (eligible),
           CASE WHEN NOT eligible THEN 'ignored'
                WHEN NOT contains(path, '~$') THEN 'workbook'
                WHEN replace(path, '~$', '') IN (SELECT path FROM files WHERE eligible AND NOT contains(path, '~$'))
                     THEN 'lock'
                ELSE 'orphan_lock' END AS verdict
    FROM files
)
SELECT *, CASE WHEN verdict IN ('workbook', 'lock') THEN replace(path, '~$', '') END AS workbook_path FROM judged
