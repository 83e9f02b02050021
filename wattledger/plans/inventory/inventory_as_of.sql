-- The generator list from only the rows loaded before each of four days.
WITH known AS (
    FROM (
        SELECT *, unnest(['2024-01-01', '2024-07-01', '2025-01-01', '2025-07-01']::DATE[]) AS as_of
        FROM @snapshot_records
    )
    WHERE loaded_at < as_of AND plant_id IS NOT NULL AND plant_name IS NOT NULL AND report_date IS NOT NULL
    QUALIFY year(report_date) = max(year(report_date)) OVER (PARTITION BY as_of, plant_id)
)
SELECT as_of, plant_id, generator_id, record_id, report_date, stage, status, capacity_mw
FROM known WHERE generator_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY as_of, plant_id, generator_id ORDER BY report_date DESC, record_id DESC) = 1
