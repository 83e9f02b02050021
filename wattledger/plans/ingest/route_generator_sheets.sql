-- Whether each register sheet loads, and where its header is.
WITH sheet_rows AS (SELECT DISTINCT * FROM generator_sheet_rows),
routes(route, sheet_name, suffix) AS (
    VALUES (1, 'Operating', '_op'), (2, 'Planned', '_planned'), (3, 'Operating_PR', '_op_pr'),
           (4, 'Planned_PR', '_planned_pr'), (5, 'Canceled or Postponed', '_cancel'),
           (6, 'Retired', '_retired'), (7, 'Retired_PR', '_retired_pr')
),
sheets AS (
    SELECT path, sheet_index, sheet_name, route, path || suffix AS file,
           min(row_index) FILTER (route IS NOT NULL AND cells[1] = 'Entity ID') AS header_row,
           count(error) AS errors, max(len(cells)) AS width, list(row_index) AS row_indexes
    FROM sheet_rows LEFT JOIN routes USING (sheet_name) GROUP BY ALL
),
alone AS (
    SELECT sheets.*,
           CASE WHEN errors > 0 THEN 'read_error' WHEN header_row IS NULL THEN 'no_marker'
                WHEN list_count(cells) < len(cells) OR len(cells) < width THEN 'bad_header'
                ELSE 'loaded' END AS own_verdict
    FROM sheets LEFT JOIN (SELECT path, sheet_index, row_index AS header_row, cells FROM sheet_rows)
      USING (path, sheet_index, header_row)
),
judged AS (
    SELECT *, CASE WHEN route IS NULL THEN 'unrouted'
                   WHEN EXISTS (FROM alone AS earlier WHERE earlier.path = alone.path AND earlier.route < alone.route
                                                        AND earlier.own_verdict <> 'loaded') THEN 'skipped'
                   ELSE own_verdict END AS verdict
    FROM alone
)
SELECT path, sheet_index, sheet_name, file, header_row, verdict,
       if(verdict = 'loaded', len(list_filter(row_indexes, lambda i: i > header_row)), 0) AS data_rows
FROM judged
