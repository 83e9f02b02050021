-- The months and sensors of each plant's file.
SELECT plant_id, count(DISTINCT measured_on)::INTEGER AS months, count(DISTINCT sensor_name)::INTEGER AS sensors
FROM @reporting_plants LEFT JOIN @monthly_series USING (plant_id)
GROUP BY plant_id
