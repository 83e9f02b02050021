-- Each plant's monthly generation of a fuel, split by capacity among its generators in service.
WITH amounts AS (
    SELECT plant_id, measured_on, fuel, sum(value) AS mwh FROM @described_series WHERE metric = 'Generation'
    GROUP BY ALL
)
SELECT amounts.plant_id, measured_on, fuel, generator_id,
       mwh * coalesce(
           capacity_mw / sum(capacity_mw) OVER (PARTITION BY amounts.plant_id, measured_on, fuel), 1
       ) AS allocated_mwh
FROM amounts LEFT JOIN @generator_master AS master
  ON master.plant_id = amounts.plant_id AND energy_source = fuel
 AND stage IN ('operating', 'retired') AND capacity_mw > 0
 AND coalesce(online_on <= measured_on, true) AND (stage = 'operating' OR coalesce(retire_on >= measured_on, true))
