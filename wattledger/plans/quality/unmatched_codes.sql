-- The codes of current records that do not decode.
WITH book AS (
    SELECT DISTINCT ON (kind, code) * FROM (
        SELECT 'fuel' AS kind, ordinal, code, description FROM energy_codes
        UNION ALL SELECT 'mover', * FROM mover_codes
        UNION ALL SELECT 'mer', * FROM mer_codes
    ) ORDER BY ordinal DESC
),
uses AS (
    SELECT record_id, plant_id, unnest(['fuel', 'mover', 'mer']) AS kind,
           unnest([reported_fuel_type_code, reported_prime_mover, mer_fuel_type_code]) AS code
    FROM @current_rows
)
SELECT uses.kind, uses.code,
       CASE WHEN uses.code IS NULL THEN 'null_code' WHEN book.code IS NULL THEN 'unknown'
            ELSE 'no_description' END AS reason,
       count(*) AS records, count(DISTINCT plant_id) AS plants, tidied.code AS suggestion
FROM uses
LEFT JOIN book ON book.kind = uses.kind AND book.code = uses.code
LEFT JOIN book AS tidied ON tidied.kind = uses.kind AND tidied.code = upper(trim(uses.code, ' '))
  AND tidied.description IS NOT NULL
WHERE book.description IS NULL
GROUP BY ALL
