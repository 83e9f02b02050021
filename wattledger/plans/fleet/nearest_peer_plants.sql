-- Each plant's five nearest others within 50 km.
SELECT plant_id,
       (row_number() OVER (PARTITION BY plant_id ORDER BY round(distance_km, 6), peer_id))::INTEGER AS peer_rank,
       peer_id, distance_km
FROM @plant_distances WHERE distance_km <= 50 QUALIFY peer_rank <= 5
