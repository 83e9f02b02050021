-- Each generation series' median ratio of positive values twelve months apart.
WITH output AS (FROM @described_series WHERE metric = 'Generation' AND value > 0)
SELECT plant_id, sensor_name, count(*) AS pairs, median(later.value / earlier.value) AS yearly_ratio,
       min(earlier.measured_on) AS first_month, max(later.measured_on) AS last_month
FROM output AS earlier JOIN output AS later USING (plant_id, sensor_name)
WHERE later.measured_on = earlier.measured_on + INTERVAL 1 YEAR
GROUP BY plant_id, sensor_name HAVING count(*) >= 12
