-- The great-circle distance between every two plants within a degree of latitude, by the haversine formula.
WITH plants AS (FROM @plant_registry)
SELECT one.plant_id, other.plant_id AS peer_id,
       2 * 6371 * asin(sqrt(least(1, sin(radians(other.latitude - one.latitude) / 2) ^ 2
           + cos(radians(one.latitude)) * cos(radians(other.latitude))
             * sin(radians(other.longitude - one.longitude) / 2) ^ 2
       ))) AS distance_km
FROM plants AS one JOIN plants AS other ON other.latitude BETWEEN one.latitude - 1 AND one.latitude + 1
WHERE one.plant_id <> other.plant_id
