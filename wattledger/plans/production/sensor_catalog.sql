-- Each series with the parts of its name and the months it covers.
SELECT plant_id, sensor_name, fuel, mover, mer, metric, unit, min(measured_on) AS first_month,
       max(measured_on) AS last_month,
       count(*) AS months, count(*) FILTER (value = 0) AS zero_months
FROM @described_series GROUP BY ALL
