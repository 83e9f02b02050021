-- Per standard header: in how many workbooks it occurs, under how many spellings, and where.
WITH kept AS (FROM @normalise_production_headers WHERE kept)
SELECT name, count(DISTINCT path) AS workbooks,
       (SELECT count(DISTINCT path) FROM kept) - count(DISTINCT path) AS missing_in,
       count(DISTINCT raw_header) AS spellings, min(column_index) AS min_index, max(column_index) AS max_index,
       CASE WHEN contains(name, 'TOT MMBTU') THEN 'total-fuel-consumed'
            WHEN contains(name, 'ELEC MMBTU') THEN 'quantity-consumed-electricity'
            WHEN contains(name, 'GROSSGEN') THEN 'gross-generation'
            WHEN contains(name, 'NETGEN') THEN 'generation' END AS metric
FROM kept GROUP BY name
