-- The monthly series with its year and the parts of each sensor name.
WITH months AS (
    SELECT plant_id, measured_on, sensor_name, @distinct_mean(value) AS value,
           min(struct_pack(fuel, mover, mer, metric, unit)) AS parts
    FROM @current_named_readings GROUP BY ALL
)
SELECT * EXCLUDE (parts), year(measured_on)::INTEGER AS year, parts.*
FROM (SELECT * REPLACE (min(parts) OVER (PARTITION BY plant_id, sensor_name) AS parts) FROM months)
