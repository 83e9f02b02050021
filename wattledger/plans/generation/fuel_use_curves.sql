-- The least-squares line of fuel use on generation for each plant, fuel and mover.
SELECT plant_id, fuel, mover, count(*) AS pairs, regr_slope(elec_mmbtu, net_mwh) AS slope,
       regr_intercept(elec_mmbtu, net_mwh) AS intercept, corr(elec_mmbtu, net_mwh) ^ 2 AS r_squared
FROM @fuel_and_output_pairs GROUP BY plant_id, fuel, mover
HAVING count(*) >= 12 AND max(net_mwh) - min(net_mwh) >= 1 AND max(elec_mmbtu) - min(elec_mmbtu) >= 1
