-- Each plant's yearly heat rate beside the median of its kind.
SELECT *, elec_mmbtu / net_mwh AS heat_rate,
       median(elec_mmbtu / net_mwh) OVER (PARTITION BY year, fuel, mover) AS peer_median
FROM (
    SELECT plant_id, year, fuel, mover, count(*) AS pairs, sum(net_mwh) AS net_mwh, sum(elec_mmbtu) AS elec_mmbtu
    FROM @fuel_and_output_pairs GROUP BY ALL
)
