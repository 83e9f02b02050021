-- One row per generator and report month: that with the highest record id.
FROM @snapshot_records
WHERE plant_id IS NOT NULL AND plant_name IS NOT NULL AND generator_id IS NOT NULL AND report_date IS NOT NULL
QUALIFY record_id = max(record_id) OVER (PARTITION BY plant_id, generator_id, report_date)
