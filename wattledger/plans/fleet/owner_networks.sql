-- The owners that each owner reaches through shared plants, by following every link.
WITH RECURSIVE holdings AS (
    SELECT DISTINCT entity_id, plant_id FROM generator_snapshots WHERE entity_id IS NOT NULL AND plant_id IS NOT NULL
),
reach(entity_id, reached) AS (
    SELECT entity_id, entity_id FROM holdings
    UNION
    SELECT reach.entity_id, partner.entity_id
    FROM reach
    JOIN holdings AS own ON own.entity_id = reached
    JOIN holdings AS partner ON partner.plant_id = own.plant_id
)
SELECT reach.entity_id, min(reached) AS network_id, count(DISTINCT reached) AS network_entities,
       count(DISTINCT plant_id) AS network_plants, count(*) FILTER (reached = reach.entity_id) AS own_plants
FROM reach JOIN holdings ON holdings.entity_id = reached GROUP BY reach.entity_id
