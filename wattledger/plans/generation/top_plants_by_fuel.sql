-- The ten largest producers of each fuel class and year.
SELECT year, mer,
       (row_number() OVER (PARTITION BY year, mer ORDER BY round(sum(value), 3) DESC, plant_id))::INTEGER AS rank,
       plant_id, sum(value) AS net_mwh, count(DISTINCT measured_on)::INTEGER AS months
FROM @described_series WHERE metric = 'Generation' GROUP BY year, mer, plant_id QUALIFY rank <= 10
