-- The part of its gross generation that each plant used itself, over the months that state both figures.
WITH series AS (FROM @described_series)
SELECT plant_id, year, fuel, mover, count(*) AS pairs, sum(gross.value) AS gross_mwh, sum(net.value) AS net_mwh,
       count(*) FILTER (net.value > gross.value) AS impossible_pairs,
       1 - sum(net.value) / sum(gross.value) AS own_use_share
FROM series AS gross JOIN series AS net USING (plant_id, year, measured_on, fuel, mover, mer, unit)
WHERE gross.metric = 'Gross Generation' AND net.metric = 'Generation' AND gross.value > 0
GROUP BY ALL
