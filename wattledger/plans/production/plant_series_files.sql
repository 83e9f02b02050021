-- Every cell of the per-plant files.
WITH series AS (FROM @monthly_series),
plants AS (FROM @reporting_plants),
file_columns AS (
    SELECT plant_id, 0 AS column_no, NULL AS sensor_name FROM plants
    UNION SELECT plant_id, dense_rank() OVER (PARTITION BY plant_id ORDER BY sensor_name), sensor_name FROM series
),
file_lines AS (
    SELECT plant_id, 0 AS line_no, NULL AS measured_on FROM plants
    UNION SELECT plant_id, dense_rank() OVER (PARTITION BY plant_id ORDER BY measured_on), measured_on FROM series
)
SELECT plant_id, line_no::INTEGER AS line_no, column_no::INTEGER AS column_no,
       CASE WHEN line_no = 0 THEN coalesce(sensor_name, 'measured_on')
            WHEN column_no = 0 THEN measured_on::VARCHAR END AS label,
       value
FROM file_lines JOIN file_columns USING (plant_id) LEFT JOIN series USING (plant_id, measured_on, sensor_name)
