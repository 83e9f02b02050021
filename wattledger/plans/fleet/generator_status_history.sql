-- Each generator's periods of unchanged stage and status.
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY plant_id, generator_id ORDER BY report_date)
              - row_number() OVER (PARTITION BY plant_id, generator_id, stage, status ORDER BY report_date) AS run
    FROM @listings
),
periods AS (
    SELECT plant_id, generator_id, stage, status, run, min(report_date) AS valid_from, count(*) AS listings
    FROM runs GROUP BY ALL
)
SELECT plant_id, generator_id, (row_number() OVER timeline)::INTEGER AS version, stage, status, valid_from,
       lead(valid_from) OVER timeline AS valid_to, listings
FROM periods WINDOW timeline AS (PARTITION BY plant_id, generator_id ORDER BY valid_from)
