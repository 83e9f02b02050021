-- Monthly output over what the capacity of the plant's latest report by then could make.
WITH reports AS (
    SELECT plant_id, report_date, coalesce(sum(capacity_mw) FILTER (stage = 'operating'), 0) AS capacity_mw
    FROM @listings GROUP BY ALL
)
SELECT output.plant_id, measured_on, net_mwh, report_date, capacity_mw,
       CASE WHEN capacity_mw > 0 THEN net_mwh / (capacity_mw * 24 * day(last_day(measured_on))) END AS capacity_factor
FROM @plant_monthly_totals AS output
ASOF JOIN reports ON output.plant_id = reports.plant_id AND measured_on >= report_date
WHERE net_mwh IS NOT NULL
