-- The generators with more than one row in the published inventory.
SELECT plant_id, generator_id, count(*) AS inventory_rows, count(DISTINCT inventory) AS distinct_rows,
       count(DISTINCT file) AS files,
       count(DISTINCT status) AS statuses, count(DISTINCT prime_mover) AS prime_movers,
       sum(nameplate_capacity_mw) AS summed_mw, max(nameplate_capacity_mw) AS max_mw
FROM @generator_inventory AS inventory
GROUP BY plant_id, generator_id HAVING count(*) > 1
