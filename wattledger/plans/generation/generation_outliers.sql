-- The generation values with an extreme robust z-score among the same series and calendar month.
WITH centred AS (
    SELECT plant_id, measured_on, sensor_name, value, median(value) OVER season AS median
    FROM @described_series WHERE metric = 'Generation'
    WINDOW season AS (PARTITION BY plant_id, sensor_name, month(measured_on))
    QUALIFY count(*) OVER season >= 5
),
spread AS (
    SELECT *, median(abs(value - median)) OVER (PARTITION BY plant_id, sensor_name, month(measured_on)) AS mad
    FROM centred
)
SELECT *, 0.6745 * (value - median) / mad AS score FROM spread WHERE mad >= 0.000001 AND abs(score) > 3.5
