-- Per plant, month and sensor, the mean of the distinct current readings.
SELECT plant_id, measured_on, sensor_name, @distinct_mean(value) AS value FROM @current_named_readings GROUP BY ALL
