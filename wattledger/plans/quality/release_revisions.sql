-- The latest year's values that changed from one release to the next that has them.
WITH editions AS (
    SELECT plant_id, measured_on, sensor_name, release_number, @distinct_mean(value) AS value
    FROM @named_readings JOIN @release_verdicts USING (file)
    WHERE release_number IS NOT NULL AND year(measured_on) = last_year GROUP BY ALL
)
SELECT *, lag(release_number) OVER releases AS previous_release, lag(value) OVER releases AS previous_value
FROM editions
WINDOW releases AS (PARTITION BY plant_id, measured_on, sensor_name ORDER BY release_number)
QUALIFY abs(value - previous_value) > 0.000001
