-- Each generator's records at its latest report date within its plant's latest report year.
FROM (
    FROM @snapshot_records WHERE plant_id IS NOT NULL AND plant_name IS NOT NULL AND report_date IS NOT NULL
    QUALIFY year(report_date) = max(year(report_date)) OVER (PARTITION BY plant_id)
)
WHERE generator_id IS NOT NULL
QUALIFY report_date = max(report_date) OVER (PARTITION BY plant_id, generator_id)
