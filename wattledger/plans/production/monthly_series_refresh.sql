-- The difference between the series of the rows loaded before December 2025 and that of all rows.
WITH loaded_earlier AS (FROM production_reports WHERE loaded_at < TIMESTAMP '2025-12-01'),
stored AS (WITH production_reports AS (FROM loaded_earlier) FROM @monthly_series)
SELECT plant_id, measured_on, sensor_name,
       CASE WHEN stored.value IS NULL THEN 'insert' WHEN fresh.value IS NULL THEN 'delete' ELSE 'update' END AS change,
       stored.value AS old_value, fresh.value AS new_value
FROM stored FULL JOIN @monthly_series AS fresh USING (plant_id, measured_on, sensor_name)
WHERE coalesce(abs(stored.value - fresh.value) > 0.000001, true)
