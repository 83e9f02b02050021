-- The runs of absent months inside each series.
SELECT plant_id, sensor_name, (previous_month + INTERVAL 1 MONTH)::DATE AS gap_start,
       (measured_on - INTERVAL 1 MONTH)::DATE AS gap_end,
       (date_diff('month', previous_month, measured_on) - 1)::INTEGER AS missing_months
FROM (
    SELECT *, lag(measured_on) OVER (PARTITION BY plant_id, sensor_name ORDER BY measured_on) AS previous_month
    FROM @monthly_series
)
WHERE missing_months > 0
