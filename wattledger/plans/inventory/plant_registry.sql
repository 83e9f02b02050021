-- One row per plant of the generator master, described by its most recently reported generators.
WITH generators AS (
    SELECT *,
           latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
               AND NOT (latitude = 0 AND longitude = 0) AS located,
           row_number() OVER (PARTITION BY plant_id ORDER BY report_date DESC, record_id DESC) AS recency
    FROM @generator_master
)
SELECT plant_id, first(plant_name ORDER BY recency) AS plant_name, first(entity_id ORDER BY recency) AS entity_id,
       first(state ORDER BY recency) AS state, max(report_date) AS last_report,
       first(latitude ORDER BY recency) FILTER (located) AS latitude,
       first(longitude ORDER BY recency) FILTER (located) AS longitude,
       count(*) AS generators, coalesce(sum(capacity_mw) FILTER (stage = 'operating'), 0) AS operating_mw,
       count(DISTINCT energy_source) AS energy_types
FROM generators GROUP BY plant_id
