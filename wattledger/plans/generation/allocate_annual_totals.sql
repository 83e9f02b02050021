-- Twelve monthly estimates for each current record that states net generation only for the year.
WITH cells AS (
    SELECT record_id, plant_id, valid_year, reported_fuel_type_code AS fuel, month, value,
           @number(net_generation_mwh) AS total,
           count(value) OVER record AS figures, min(value) OVER record AS lowest
    FROM @current_rows JOIN @month_cells USING (record_id)
    WHERE family = 'netgen' AND plant_id IS NOT NULL AND valid_year IS NOT NULL
    WINDOW record AS (PARTITION BY record_id)
),
donors AS (
    SELECT valid_year, fuel, month, sum(value) AS month_mwh,
           sum(sum(value)) OVER (PARTITION BY valid_year, fuel) AS year_mwh
    FROM cells WHERE figures = 12 AND lowest >= 0 GROUP BY valid_year, fuel, month
)
SELECT record_id, make_date(valid_year, month, 1) AS measured_on, plant_id,
       if(year_mwh > 0, total * month_mwh / year_mwh, total / 12) AS net_mwh,
       if(year_mwh > 0, 'donors', 'even') AS basis
FROM cells LEFT JOIN donors USING (valid_year, fuel, month) WHERE figures = 0 AND total IS NOT NULL
