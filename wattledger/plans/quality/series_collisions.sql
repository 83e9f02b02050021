-- The series values that rest on two or more distinct readings.
SELECT plant_id, measured_on, sensor_name, avg(DISTINCT reading) AS value, count(*) AS readings,
       sum(reading) AS reading_sum,
       count(DISTINCT reading) AS distinct_values, count(DISTINCT file) AS files, min(reading) AS min_value,
       max(reading) AS max_value, if(max(in_file) > 1, 'within_file', 'between_files') AS cause
FROM (
    SELECT *, value AS reading,
           count(DISTINCT value) OVER (PARTITION BY plant_id, measured_on, sensor_name, file) AS in_file
    FROM @current_named_readings
)
GROUP BY plant_id, measured_on, sensor_name HAVING distinct_values > 1
