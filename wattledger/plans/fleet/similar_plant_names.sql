-- Every two plants of one state whose names share at least 70 percent of their three-character runs.
WITH plants AS (
    SELECT plant_id, state, trim(regexp_replace(lower(plant_name), '[^\pL\pN]+', ' ', 'g')) AS words,
           list_distinct(list_transform(range(1, length(words) - 1), lambda i: substr(words, i, 3))) AS runs
    FROM @plant_registry
)
SELECT one.plant_id, other.plant_id AS other_plant_id, state,
       len(list_intersect(one.runs, other.runs)) / len(list_distinct(one.runs || other.runs)) AS similarity
FROM plants AS one JOIN plants AS other USING (state)
WHERE one.plant_id < other.plant_id AND len(one.runs) > 0 AND similarity >= 0.7
