-- The current records and families whose months miss the stated total by more than six.
WITH sums AS (
    SELECT record_id, family, plant_id, file, count(value)::INTEGER AS months,
           coalesce(sum(TRY_CAST(cell AS DECIMAL(38, 12))) FILTER (value IS NOT NULL), 0) AS month_sum,
           CASE family WHEN 'quantity' THEN total_fuel_consumption_quantity
                       WHEN 'tot_mmbtu' THEN total_fuel_consumption_mmbtu
                       WHEN 'elec_mmbtu' THEN elec_fuel_consumption_mmbtu
                       WHEN 'netgen' THEN net_generation_mwh END AS total
    FROM @current_rows JOIN @month_cells USING (record_id, file) GROUP BY ALL
)
SELECT record_id, family, plant_id, file, months, month_sum::DOUBLE AS month_sum, @number(total) AS stated_total
FROM sums WHERE stated_total IS NOT NULL AND abs(month_sum - TRY_CAST(total AS DECIMAL(38, 12))) > 6
