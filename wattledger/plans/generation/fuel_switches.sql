-- The years in which a plant's main fuel differs from that of its previous year with one.
WITH main AS (
    SELECT plant_id, year, fuel, sum(value) / sum(sum(value)) OVER (PARTITION BY plant_id, year) AS share
    FROM @described_series WHERE metric = 'Total Fuel Consumed' AND value > 0 GROUP BY plant_id, year, fuel
    QUALIFY row_number() OVER (PARTITION BY plant_id, year ORDER BY round(sum(value), 3) DESC, fuel) = 1
)
SELECT *, lag(year) OVER timeline AS previous_year, lag(fuel) OVER timeline AS previous_fuel,
       lag(share) OVER timeline AS previous_share
FROM main WINDOW timeline AS (PARTITION BY plant_id ORDER BY year) QUALIFY fuel <> previous_fuel
