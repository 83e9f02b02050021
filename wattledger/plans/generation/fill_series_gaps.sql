-- Each series with a row for every absent month, interpolated where at most three are absent in a row.
WITH series AS (FROM @monthly_series),
absent AS (SELECT *, unnest(range(missing_months)) AS step FROM @series_gaps)
SELECT *, 'observed' AS origin FROM series
UNION ALL
SELECT plant_id, (gap_start + to_months(step))::DATE, sensor_name,
       CASE WHEN missing_months <= 3
            THEN earlier.value + (later.value - earlier.value) * (step + 1) / (missing_months + 1) END,
       if(missing_months <= 3, 'interpolated', 'missing')
FROM absent
JOIN (SELECT *, measured_on + INTERVAL 1 MONTH AS gap_start FROM series) AS earlier
  USING (plant_id, sensor_name, gap_start)
JOIN (SELECT *, measured_on - INTERVAL 1 MONTH AS gap_end FROM series) AS later USING (plant_id, sensor_name, gap_end)
