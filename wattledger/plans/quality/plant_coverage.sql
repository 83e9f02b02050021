-- Which plants are in the generator master, in the monthly series, or in both.
SELECT plant_id,
       CASE WHEN count(report_date) = 0 THEN 'series_only' WHEN count(measured_on) = 0 THEN 'inventory_only'
            ELSE 'both' END AS coverage,
       count(report_date) AS generators, count(*) FILTER (stage = 'operating') AS operating_generators,
       count(DISTINCT measured_on) AS series_months, max(report_date) AS last_report, max(measured_on) AS last_measured
FROM (FROM @generator_master UNION ALL BY NAME FROM @monthly_series)
GROUP BY plant_id
