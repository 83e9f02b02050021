-- The plants that each plant reaches in steps of at most 1 km, by following every link.
WITH RECURSIVE registry AS (FROM @plant_registry),
links AS MATERIALIZED (FROM @plant_distances WHERE distance_km <= 1),
reach(plant_id, reached) AS (
    SELECT plant_id, plant_id FROM registry
    UNION
    SELECT reach.plant_id, peer_id FROM reach JOIN links ON links.plant_id = reached
)
SELECT reach.plant_id, min(reached) AS site_id, count(*) AS site_plants, sum(operating_mw) AS site_mw
FROM reach JOIN registry ON registry.plant_id = reached GROUP BY reach.plant_id
