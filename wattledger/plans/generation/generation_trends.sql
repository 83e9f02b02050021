-- Each plant's monthly generation beside that of a year before and of the trailing twelve months.
WITH output AS (SELECT plant_id, measured_on, net_mwh FROM @plant_monthly_totals WHERE net_mwh IS NOT NULL),
year_later AS (
    SELECT plant_id, (measured_on + INTERVAL 1 YEAR)::DATE AS measured_on, net_mwh AS prior_year_mwh FROM output
)
SELECT *, CASE WHEN prior_year_mwh > 0 THEN net_mwh / prior_year_mwh END AS yoy_ratio,
       (count(*) OVER last_year)::INTEGER AS trailing_months,
       CASE WHEN count(*) OVER last_year = 12 THEN sum(net_mwh) OVER last_year END AS trailing_mwh
FROM output LEFT JOIN year_later USING (plant_id, measured_on)
WINDOW last_year AS (PARTITION BY plant_id ORDER BY measured_on RANGE INTERVAL 11 MONTHS PRECEDING)
