-- The months in which one machine has both positive generation and positive fuel use for electricity.
WITH series AS (FROM @described_series WHERE value > 0)
SELECT plant_id, year, fuel, mover, made.value AS net_mwh, burnt.value AS elec_mmbtu
FROM series AS made JOIN series AS burnt USING (plant_id, year, measured_on, fuel, mover, mer, unit)
WHERE made.metric = 'Generation' AND burnt.metric = 'Quantity Consumed For Electricity'
