-- The series of the plant with the most records, numbered in export order.
SELECT *, row_number() OVER (ORDER BY measured_on, sensor_name) AS position
FROM @monthly_series
WHERE plant_id = (
    SELECT plant_id FROM production_reports WHERE plant_id IS NOT NULL
    GROUP BY plant_id ORDER BY count(DISTINCT record_id) DESC, plant_id LIMIT 1
)
