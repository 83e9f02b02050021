-- Each plant's monthly sum of every metric.
SELECT plant_id, measured_on,
       sum(value) FILTER (metric = 'Generation') AS net_mwh,
       sum(value) FILTER (metric = 'Gross Generation') AS gross_mwh,
       sum(value) FILTER (metric = 'Quantity Consumed For Electricity') AS elec_mmbtu,
       sum(value) FILTER (metric = 'Total Fuel Consumed') AS total_mmbtu,
       count(*) AS sensors
FROM @described_series GROUP BY ALL
