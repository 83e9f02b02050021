-- Yearly net generation by state and fuel class.
WITH mix AS (
    SELECT state, year, mer, sum(value) AS net_mwh, count(DISTINCT plant_id) AS plants
    FROM @described_series LEFT JOIN @plant_registry USING (plant_id) WHERE metric = 'Generation' GROUP BY ALL
)
SELECT *, CASE WHEN sum(net_mwh) OVER state_year > 0 THEN net_mwh / sum(net_mwh) OVER state_year END AS share
FROM mix WINDOW state_year AS (PARTITION BY state, year)
