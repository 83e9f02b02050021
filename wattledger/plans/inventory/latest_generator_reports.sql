-- Each generator's most recent records.
SELECT record_id, plant_id, generator_id, report_date, file, status FROM @latest_records
