-- The rows that, in order of arrival, report a later month and another stage than the generator's last such row.
WITH news AS (
    FROM @snapshot_records
    WHERE plant_id IS NOT NULL AND plant_name IS NOT NULL AND generator_id IS NOT NULL AND report_date IS NOT NULL
    QUALIFY coalesce(report_date > max(report_date) OVER (
        PARTITION BY plant_id, generator_id ORDER BY loaded_at, record_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT record_id, plant_id, generator_id, report_date,
       lag(stage) OVER (PARTITION BY plant_id, generator_id ORDER BY report_date) AS old_stage,
       stage AS new_stage, capacity_mw
FROM news QUALIFY old_stage <> new_stage
